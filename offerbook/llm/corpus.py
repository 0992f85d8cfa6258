"""Helpers for reading corpus tables and joining per-row annotations back to documents."""

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.sources.datasets import get_dataset_path

# A prime, so that ids with a common stride still use the whole bitmap.
_BITMAP_BITS = 2**26 - 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, to distinguish rows with duplicate or null ids."""
    return F.array("doc_id", F.xxhash64("text"))


def unique_column_name(df: DataFrame, name: str = "_found") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    join_key: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``annotations`` to ``docs`` and add the columns returned by ``build_columns``.

    ``annotations`` must be unique on its ``key`` column. ``build_columns`` receives the matching
    row as a struct, which is null for unmatched documents.
    """
    struct_name = unique_column_name(docs)
    key_name = unique_column_name(docs, "_key")
    annotation = F.col(struct_name)
    packed = annotations.select(F.struct("*").alias(struct_name))
    # Compute the join key first so that text is not shuffled if the caller later drops it.
    joined = docs.withColumn(key_name, join_key).join(
        packed, F.col(key_name) == annotation["key"], "left"
    )
    return joined.withColumns(dict(build_columns(annotation))).drop(
        struct_name, key_name
    )


def join_sparse_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like ``join_annotations`` on ``row_key``, but unannotated rows bypass the join.

    This avoids shuffling their text at the cost of a second scan. ``annotations`` should be
    materialized.
    """
    candidates, unmatched = split_by_bitmap(docs, _extract_doc_ids(annotations))
    null_annotation = F.lit(None).cast(annotations.schema)
    annotated = join_annotations(candidates, annotations, row_key(), build_columns)
    return annotated.union(unmatched.withColumns(dict(build_columns(null_annotation))))


def drop_annotated_rows(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Drop rows whose ``row_key`` matches a ``key`` in ``annotations``; see ``join_sparse_annotations``."""
    candidates, unmatched = split_by_bitmap(docs, _extract_doc_ids(annotations))
    key_name = unique_column_name(docs)
    keys = annotations.select(F.col("key").alias(key_name))
    return candidates.join(keys, row_key() == F.col(key_name), "left_anti").union(
        unmatched
    )


def prefilter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``doc_ids``, plus any false positives; see ``split_by_bitmap``.

    As in a join, null ids never match.
    """
    return split_by_bitmap(docs.filter(F.col("doc_id").isNotNull()), doc_ids)[0]


def split_by_bitmap(
    df: DataFrame, keys: DataFrame, key_col: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key_col`` may be in ``keys`` and rows where it is definitely not.

    Equal values, including nulls, go to the same side, and ``df`` is not shuffled. The keys are
    hashed into a fixed-size bitmap, so at most 2^20 words are broadcast.
    """
    bit_index = F.pmod(F.coalesce(F.col(key_col), F.lit(0)), F.lit(_BITMAP_BITS)).cast(
        "int"
    )
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    struct_name = unique_column_name(df)
    bitmap_words = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    bitmap = F.broadcast(bitmap_words.select(F.struct("*").alias(struct_name)))
    entry = F.col(struct_name)
    is_set = (word_index == entry["word"]) & (entry["bits"].bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def _extract_doc_ids(annotations: DataFrame) -> DataFrame:
    return annotations.select(F.col("key")[0].alias("doc_id"))
