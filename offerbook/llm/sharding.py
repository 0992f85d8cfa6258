"""Split a corpus into size-bounded shards by extendible hashing, using only built-in functions.

A bucket holds the rows that share a hash prefix. All rows start in one bucket, and a bucket splits
on the next bit only while it exceeds the size limit. Shards are named after their prefix, so when
the corpus grows, shards that are still within the limit keep their names and their rows.

The directory maps hash prefixes to shards. It has one level for every few bits, so a single deep
bucket adds a level instead of repeatedly doubling the whole directory.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.llm.corpus import unique_column_name, text_or_empty, join_annotations
from offerbook.operators.skew import salted_join
from offerbook.scratch import materialize
from offerbook.session import get_shuffle_partitions

_HASH_BITS = 62
_DEFAULT_SHARD_KEYS = ("doc_id", "text")


def with_shards(
    docs: DataFrame,
    most_bytes: int,
    keys: Sequence[str] = _DEFAULT_SHARD_KEYS,
    level_bits: int = 12,
) -> DataFrame:
    """Add ``shard``, its ``depth`` in bits, its ``shard_bytes`` and an ``oversized`` flag.

    Rows are hashed on ``keys``, including nulls. A row's size is the UTF-8 byte length of its text,
    or 0 if the text is null. A shard's name is ``s`` followed by its hash prefix in binary.

    Rows with equal keys cannot be split. If such a group, or a single row, exceeds ``most_bytes``,
    it gets a dedicated shard. Only these shards are marked as oversized.
    """
    if most_bytes < 1:
        raise ValueError("most_bytes must be positive")
    # A leading 1 bit distinguishes prefixes of different lengths, as in binary heap indexing.
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )
    sizes = docs.select(
        key_hash.alias("path"), F.octet_length(text_or_empty()).alias("bytes")
    )

    temp_col = unique_column_name(docs, "_bucket")
    bucket = F.col(temp_col)
    assigned = docs.withColumn(temp_col, F.lit(None))
    for depth, directory in _directory_levels(
        materialize(sizes), most_bytes, level_bits
    ):
        join_key = _hash_prefix(key_hash, F.lit(depth))
        assigned = join_annotations(
            assigned,
            directory,
            join_key,
            lambda entry: {temp_col: F.coalesce(bucket, entry)},
        )
    columns = {
        "shard": F.overlay(F.bin(bucket["bucket"]), F.lit("s"), 1),
        "depth": bucket["depth"],
        "shard_bytes": bucket["bytes"],
        "oversized": bucket["bytes"] > most_bytes,
    }
    return assigned.withColumns(columns).drop(temp_col)


def write_shards(
    docs: DataFrame,
    path: str,
    most_bytes: int,
    keys: Sequence[str] = _DEFAULT_SHARD_KEYS,
) -> DataFrame:
    """Write one Parquet file per shard, in ``shard=...`` partitions under a new ``path``.

    Returns the rows read back from ``path``, including the columns added by ``with_shards``.
    """
    sharded = with_shards(docs, most_bytes, keys)
    # Shards are ranges of a uniform hash, so partitioning on their leading bits balances the load.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    leading_bits = F.conv(F.rpad(F.substring("shard", 2, 32), 32, "0"), 2, 10).cast(
        "bigint"
    )
    repartitioned = sharded.repartitionById(
        num_partitions, F.shiftright(leading_bits * num_partitions, 32).cast("int")
    )
    repartitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _directory_levels(
    sizes: DataFrame, most_bytes: int, level_bits: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the depth and prefix (``key``) to bucket lookup table of each level that has shards."""
    must_split = (F.col("bytes") > most_bytes) & (F.col("lowest") != F.col("highest"))
    for min_depth in range(0, _HASH_BITS, level_bits):
        max_depth = min(min_depth + level_bits, _HASH_BITS)
        buckets = materialize(_compute_bucket_sizes(sizes, min_depth, max_depth))
        to_split = buckets.filter(must_split)
        children = to_split.select(
            F.explode(_descendant_buckets(F.lit(1))).alias("bucket")
        )
        reachable = buckets.filter(F.col("depth") == min_depth).unionByName(
            buckets.join(children, "bucket")
        )
        shards = materialize(reachable.filter(~must_split))
        pending = to_split.filter(F.col("depth") == max_depth).select("bucket")
        depth = shards.agg(F.max("depth")).first()[0]
        is_last = pending.isEmpty()
        if depth is not None or is_last:
            prefixes = F.explode(
                _descendant_buckets(F.lit(depth or 0) - F.col("depth"))
            ).alias("key")
            yield depth or 0, materialize(
                shards.select(prefixes, "bucket", "depth", "bytes")
            )
        if is_last:
            return
        bucketed = sizes.withColumn(
            "bucket", _hash_prefix(F.col("path"), F.lit(max_depth))
        )
        sizes = materialize(
            salted_join(bucketed, pending, ["bucket"], "path", "left_semi")
        )


def _compute_bucket_sizes(
    sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Compute the byte size of every non-empty bucket in a depth range, in a single pass."""
    deepest_buckets = sizes.groupBy(_hash_prefix(F.col("path"), F.lit(max_depth))).agg(
        F.sum("bytes").alias("bytes"),
        F.min("path").alias("lowest"),
        F.max("path").alias("highest"),
    )
    return (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", _hash_prefix(F.col("lowest"), F.col("depth")).alias("bucket"))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return F.call_function("shiftright", key_hash, _HASH_BITS - depth)


def _descendant_buckets(extra_bits: Column) -> Column:
    """Return the descendants of a row's bucket whose prefixes are ``extra_bits`` longer."""
    start, end = (
        F.call_function("shiftleft", F.col("bucket") + offset, extra_bits)
        for offset in (0, 1)
    )
    return F.sequence(start, end - 1)
