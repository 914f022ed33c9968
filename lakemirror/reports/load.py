"""Reports on change log event volume and delivery lag."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    percentile_approx,
    sequence,
    when,
)

from lakemirror.functions.times import micros_between
from lakemirror.schemas import TABLE_KEY
from lakemirror.storage.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Candidate decay factors for the forecast: a day's weight relative to the next day. 1 gives the unweighted mean.
_DAILY_DECAYS = (1.0, 0.99, 0.98, 0.96)


def delivery_lag_quantiles(events: DataFrame) -> DataFrame:
    """Return quantiles of event delivery lag, in microseconds, for each commit date."""
    lags = events.select(
        "seq",
        col("event_time").cast("date").alias("event_day"),
        micros_between(col("event_time"), col("received_at")).alias("lag"),
    )
    return (
        lags.distinct()
        .groupBy("event_day")
        .agg(
            count("*").alias("n_events"),
            F.max("lag").alias("max_lag"),
            percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "event_day", "n_events", "max_lag", "q[0] p50", "q[1] p95", "q[2] p99"
        )
    )


def find_busiest_tables(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return exact event counts for tables with at least ``1 / share_denominator`` of all successful events."""
    counts = (
        events.filter("ok")
        .groupBy(*TABLE_KEY)
        .agg(count_distinct("seq").alias("n_events"))
    )
    counts = materialize(counts)
    return counts.filter(
        col("n_events") * share_denominator >= counts.agg(F.sum("n_events")).scalar()
    )


def forecast_event_load(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return ``actual`` and ``predicted`` daily event counts per database for the log's last ``horizon_days``.

    The forecast is an exponentially weighted mean of the earlier days. One decay factor is selected for all
    databases, using the end of the training period as a validation set.
    """
    day = col("event_time").cast("date").alias("load_day")
    counts = materialize(
        events.filter("ok")
        .groupBy("db", day)
        .agg(count_distinct("seq").alias("actual"))
    )
    start, end = (
        bound or date.today()
        for bound in counts.agg(F.min("load_day"), F.max("load_day")).first()
    )
    horizon = timedelta(days=horizon_days)
    train_end = end - horizon

    train_df = counts.filter(col("load_day") <= train_end)
    decay = _select_best_decay(train_df, start, train_end - horizon, horizon_days)
    predictions = train_df.groupBy("db").agg(
        _weighted_mean_load(start, train_end, decay).alias("predicted")
    )
    forecast_days = sequence(lit(train_end + timedelta(days=1)), lit(end))
    forecast = predictions.withColumn("load_day", explode(forecast_days)).join(
        counts, ["db", "load_day"], "left"
    )
    return forecast.fillna({"actual": 0}).select(
        "db", "load_day", "actual", "predicted"
    )


def _weighted_mean_load(start: date, end: date, decay: float) -> Column:
    """Return the exponentially weighted mean daily load from ``start`` to ``end``. Missing days count as 0."""
    n_days = max((end - start).days + 1, 1)
    total_weight = n_days if decay == 1 else (1 - decay**n_days) / (1 - decay)
    age_days = datediff(lit(end), "load_day")
    return (
        F.sum(when(age_days >= 0, col("actual") * F.pow(decay, age_days)).otherwise(0))
        / total_weight
    )


def _select_best_decay(
    train_df: DataFrame, start: date, fit_end: date, horizon_days: int
) -> float:
    """Return the decay factor with the lowest squared error on the validation days after ``fit_end``."""
    if (fit_end - start).days < horizon_days:
        return _DAILY_DECAYS[0]
    validation_mean = (
        F.sum(when(col("load_day") > fit_end, col("actual")).otherwise(0))
        / horizon_days
    )
    errors = array(
        *(
            _weighted_mean_load(start, fit_end, decay) - validation_mean
            for decay in _DAILY_DECAYS
        )
    )
    errors_by_db = train_df.groupBy("db").agg(errors.alias("misses"))
    squared_errors = errors_by_db.agg(
        *(F.sum(col("misses")[i] ** 2) for i in range(len(_DAILY_DECAYS)))
    ).first()
    return _DAILY_DECAYS[list(squared_errors).index(min(squared_errors))]
