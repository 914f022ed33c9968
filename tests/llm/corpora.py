"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' output and intermediate columns, used to test for column name collisions.
CLASHING_NAMES = (
    "size score kept key group node row row_id start length offset ids mentions held_out toxic doc place identity rank "
    "tokens digest draw part slice _metadata _key _doc _piece"
).split()


def generate_text(seed, n_words, syllables="ba de ki lo mu na pe ri so tu".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Ünï\u00a0çödé\u2003 漢字 🙂 İ ẞ\x00\x1c end ",
    "  it's  <|endoftext|>\n\nA.,b  ",
    "z" * 5000,
    "12 34 ?!",
    LONG_TEXT,
]


def make_document_rows(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


# The edge-case texts, followed by a duplicate row, a duplicate ID with different text, and two rows with null IDs.
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    *[{"doc_id": 20, "text": "twice the same row", "source": "a", "lang": "en"}] * 2,
    {"doc_id": 3, "text": "a second text for this id", "source": "a"},
    {"text": "no id at all"},
    {},
]


def arrow_documents(rows):
    table = pa.Table.from_pylist(list(rows), SCHEMA)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``rows``, with an extra column for each of ``CLASHING_NAMES``."""
    return spark.createDataFrame(arrow_documents(rows)).repartition(3)


def write_corpus(folder, rows, toxicity_by_id=None):
    """Write the ``documents`` and ``labels`` Parquet files. ``toxicity_by_id`` maps document IDs to 0 or 1."""
    labels = {
        "doc_id": pa.array(toxicity_by_id or [], pa.int64()),
        "toxic": pa.array((toxicity_by_id or {}).values(), pa.int32()),
    }
    pq.write_table(arrow_documents(rows), Path(folder, "documents.parquet"))
    pq.write_table(pa.table(labels), Path(folder, "labels.parquet"))
    return str(folder)
