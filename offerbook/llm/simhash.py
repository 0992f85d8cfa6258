"""64-bit SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Uses only built-in functions. Term weights are aggregated map-side, so only one row of partial sums
per document is shuffled.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import total
from offerbook.llm.corpus import (
    row_key,
    unique_column_name,
    text_or_empty,
    join_annotations,
)
from offerbook.llm.expressions import index_range
from offerbook.operators.skew import salted_join, salted_many_to_many_join
from offerbook.scratch import materialize

FINGERPRINT_BITS = 64

WeightFunction = Callable[[Column], Column]


def by_length(term: Column) -> Column:
    """Weight a term by length, a corpus-free proxy for rarity, capped so blobs cannot dominate."""
    return F.least(F.length(term), F.lit(31))


def with_fingerprints(
    docs: DataFrame, ngram_size: int = 2, weight_fn: WeightFunction = by_length
) -> DataFrame:
    """Add a bigint ``fingerprint`` of each full text. Identical texts get the same fingerprint.

    A term is ``ngram_size`` consecutive lowercased words, or all the words of a shorter text. Each
    occurrence adds its integer weight from ``weight_fn`` to the bits set in its hash and subtracts
    it from the others. Ties resolve to 0, so text that is null or has no words yields 0.
    """
    fingerprints = compute_fingerprints(docs, ngram_size, weight_fn)
    return join_annotations(
        docs, fingerprints, row_key(), lambda row: {"fingerprint": row["fingerprint"]}
    )


def compute_fingerprints(
    docs: DataFrame, ngram_size: int = 2, weight_fn: WeightFunction = by_length
) -> DataFrame:
    """Like ``with_fingerprints``, but return ``(key, fingerprint)`` per distinct ``row_key``."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    starts = index_range(F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    term = F.concat_ws(
        " ", *[F.get("words", F.col("start") + n) for n in range(ngram_size)]
    )
    weight = (
        F.when(F.size("words") > 0, weight_fn(F.col("term")))
        .otherwise(0)
        .cast("bigint")
    )
    weighted_hashes = (
        docs.select(
            row_key()[0].alias("id"),
            row_key()[1].alias("variant"),
            words.alias("words"),
        )
        .withColumn("start", F.explode(starts))
        .withColumn("term", term)
        .select(
            "id", "variant", F.xxhash64("term").alias("hash"), weight.alias("votes")
        )
    )

    def majority_bit(bit: int) -> Column:
        set_bit_weight = F.sum(F.shiftright("hash", bit).bitwiseAND(1) * F.col("votes"))
        return F.shiftleft((2 * set_bit_weight > F.sum("votes")).cast("bigint"), bit)

    aggregated = weighted_hashes.groupBy("id", "variant").agg(
        total(map(majority_bit, range(FINGERPRINT_BITS))).alias("bits")
    )
    return aggregated.select(
        F.array("id", "variant").alias("key"), F.col("bits").alias("fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_similar_fingerprints(
    df: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within ``radius`` bits, in both orders.

    Returns ``(fingerprint, other, distance)``. Nulls and duplicates are dropped first, so exact
    duplicates add no join cost.

    The bits are split into ``num_blocks`` blocks, and a matching pair differs in at most ``radius``
    of them. There is one table for each possible set of remaining blocks, whose bits form the join
    key. A pair is emitted only from the first table in which its keys match. More blocks give
    longer keys but more tables: the default of 20 tables with keys of about 32 bits scales to a few
    billion fingerprints. Skewed keys are salted across tasks.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError("there must be more blocks than the radius, and at most 64")
    masks = F.array(*map(_long_literal, _table_masks(radius, num_blocks)))
    fingerprint = F.col("fingerprint")
    other = F.col("other")
    left_df = (
        materialize(df.select(fingerprint).dropna().distinct())
        .select(fingerprint, F.posexplode(masks).alias("table", "mask"))
        .select(
            fingerprint, "table", fingerprint.bitwiseAND(F.col("mask")).alias("key")
        )
    )
    right_df = left_df.withColumnRenamed("fingerprint", "other")
    masked_diffs = F.transform(
        masks, lambda mask: fingerprint.bitwiseXOR(other).bitwiseAND(mask)
    )
    return (
        salted_many_to_many_join(
            left_df, right_df, ["table", "key"], spread_by="fingerprint"
        )
        .withColumn("distance", hamming_distance(fingerprint, other))
        .filter(F.col("distance").between(1, radius))
        .filter(F.array_position(masked_diffs, _long_literal(0)) == F.col("table") + 1)
        .select(fingerprint, other, "distance")
    )


def with_neighbour_counts(
    df: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within ``radius`` bits.

    ``df`` is scanned more than once, so materialize it first. Null fingerprints get a count of 0.
    """
    frequencies = materialize(df.groupBy("fingerprint").count())
    pairs = find_similar_fingerprints(frequencies, radius, num_blocks)
    neighbours = pairs.join(frequencies.toDF("other", "count"), "other").select(
        *frequencies.columns
    )
    counts = (
        frequencies.union(neighbours)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )

    temp_col = unique_column_name(df)
    packed = df.select("fingerprint", F.struct("*").alias("row"))
    joined = salted_join(packed, counts, ["fingerprint"], spread_by="row", how="left")
    unpacked = joined.select(
        "row.*", F.coalesce("n_near", _long_literal(0)).alias(temp_col)
    )
    return unpacked.withColumn("n_near", F.col(temp_col)).drop(temp_col)


def _table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the signed 64-bit mask that selects each table's key bits."""
    boundaries = [FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    unsigned_masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in unsigned_masks]


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
