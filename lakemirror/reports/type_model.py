"""A model, trained on the catalog, that predicts a column's type family from its name.

Each name yields four features: the whole name, its last word, its first word, and a constant fallback. The model
stores each feature's most frequent type family and how reliably the feature predicts it. A name is assigned the
family of its most reliable feature (a decision list; Yarowsky, 1994). The model is a DataFrame, trained and applied
with aggregations and joins, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    try_element_at,
    when,
)

from lakemirror.operators.keyed import skew_join

TYPE_FAMILIES = {
    "integer": ("tinyint", "smallint", "int", "integer", "bigint"),
    "fraction": ("float", "double", "double precision", "decimal", "numeric"),
    "text": ("string", "char", "varchar"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp": ("timestamp",),
}

# Pseudocount of wrong predictions added to each feature, so that rare features don't rank highest by chance.
_SMOOTHING = 2


def type_family(declared_type: Column) -> Column:
    base = lower(substring_index(declared_type, "(", 1))
    return coalesce(
        *(when(base.isin(*types), family) for family, types in TYPE_FAMILIES.items()),
        lit("other"),
    )


def declared_families(tables: DataFrame) -> DataFrame:
    """Return one row per declared column, with ``table_id``, ``column_name`` and ``family``."""
    columns = tables.select("table_id", inline("cols"))
    return columns.select(
        "table_id",
        col("name").alias("column_name"),
        type_family(col("type")).alias("family"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    camel_case_split = regexp_replace("column_name", r"(?<=\p{Ll})(?=\p{Lu})", " ")
    words = regexp_extract_all(lower(camel_case_split), lit(r"\p{L}+"), 0)
    features = [
        concat_ws(" ", lit("whole"), words),
        concat_ws(" ", lit("last"), try_element_at(words, lit(-1))),
        concat_ws(" ", lit("first"), try_element_at(words, lit(1))),
        lit("any"),
    ]
    return df.withColumn("clue", explode(array(*features)))


def train_type_model(columns: DataFrame) -> DataFrame:
    """Train the model on (column_name, family) rows.

    Returns one row per feature (``clue``), with its ``predicted_family`` and ``reliability``.
    """
    counts = _with_features(columns.groupBy("column_name", "family").count())
    return (
        counts.groupBy("clue", "family")
        .agg(F.sum("count").alias("n"))
        .groupBy("clue")
        .agg(
            F.max(struct("n", "family"))["family"].alias("predicted_family"),
            (F.max("n") / (F.sum("n") + _SMOOTHING)).alias("reliability"),
        )
    )


def predict_families(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_family`` and its ``reliability`` to each row, based on ``column_name``."""
    best_predictions = (
        skew_join(_with_features(df.select("column_name").distinct()), model, ["clue"])
        .groupBy("column_name")
        .agg(F.max(struct("reliability", "predicted_family")).alias("best"))
    )
    with_predictions = skew_join(df, best_predictions, ["column_name"], "left")
    return with_predictions.select(
        *df.columns, "best.predicted_family", "best.reliability"
    )
