"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    _found _FOUND_ _bucket _key _salt key row hash words line line_no bucket bytes path count word
    bits label home block queue position start length text_hash a b odd.name _rank
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "?!",
    "one",
    "Ünï İ ΟΔΟΣ ǅ é ́a K",
    "日本語のテキスト 😀😀 tab\there\r\nnul\x00 nbsp x\x1cy z\x85",
]


def generate_text(seed, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "klmnprst" for vowel in "aeiou"]
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, words))


def table(rows, schema=DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling any missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema)).coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' temporary columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_and_check_passthrough(df) -> list:
    """Collect the rows, asserting that the conflicting columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert len(set(df.columns)) == len(df.columns)
    return rows


def write_corpus(data_dir: Path, documents=(), labels=(), benchmark=()) -> str:
    pq.write_table(table(documents), data_dir / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    pq.write_table(table(benchmark, BENCHMARK_SCHEMA), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_texts(data_dir: Path) -> dict[int, str]:
    columns = pq.read_table(data_dir / "documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def assert_matches_sql(df, sql: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
