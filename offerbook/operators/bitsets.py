"""Bitsets of dense integers, stored as ``(word, bits)`` rows of 64 consecutive values each.

Packing is a partial aggregate, so it shuffles up to 64 times fewer rows and duplicate values add
no cost. Any additional columns of a bitset DataFrame are grouping keys, with one set per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64

# Prime, so that values with a common stride still spread across the whole filter.
_FILTER_BITS = 2**28 - 57
_FILTER_WORDS_PER_ROW = 16


def word_index(member: Column) -> Column:
    """Return the index of the word that contains ``member``."""
    return F.shiftright(member, WORD_BITS.bit_length() - 1)


def has_member_bit(member: Column) -> Column:
    """Check whether the member's bit is set in ``bits``, which must be the member's word."""
    return F.col("bits").bitwiseAND(_bit_mask(member)) != 0


def to_bitset_words(df: DataFrame, col_name: str, *keys: str) -> DataFrame:
    """Convert each non-null value of a column to a single-bit word, without merging."""
    member = F.col(col_name)
    non_null = df.filter(member.isNotNull())
    return non_null.select(
        *keys, word_index(member).alias("word"), _bit_mask(member).alias("bits")
    )


def packed(df: DataFrame, col_name: str, *keys: str) -> DataFrame:
    """Build a bitset from a column's non-null values."""
    return merge_bitset_words(to_bitset_words(df, col_name, *keys))


def merge_bitset_words(words: DataFrame) -> DataFrame:
    """Merge a bitset into one row per word using bitwise OR."""
    return words.groupBy(*words.drop("bits").columns).agg(
        F.bit_or("bits").alias("bits")
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the bitset of values in ``left`` but not ``right``. The inputs need not be merged."""
    keys = [name for name in left.columns if name != "bits"]
    keep_mask = F.bitwise_not(F.coalesce(F.bit_or("others"), F.lit(0)))
    return (
        left.unionByName(
            right.withColumnRenamed("bits", "others"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.bit_or("bits").bitwiseAND(keep_mask).alias("bits"))
        .filter(F.col("bits") != 0)
    )


def split_by_bitset(
    df: DataFrame, members: DataFrame, col_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``col_name`` may be in ``members`` and definite non-matches.

    ``df`` is not shuffled. Members are mapped by modulo into a bitmap filter of at most 32 MiB,
    which is broadcast. The filter is exact for values less than about 268 million apart.
    """
    bit_index = F.pmod(F.col(col_name), F.lit(_FILTER_BITS))
    slot = (word_index(bit_index) % _FILTER_WORDS_PER_ROW).cast("int")
    first_word = word_index(bit_index) - slot
    words = [
        F.bit_or(F.when(slot == i, _bit_mask(bit_index)).otherwise(0))
        for i in range(_FILTER_WORDS_PER_ROW)
    ]
    bitmap = members.groupBy(first_word.alias("_first_word")).agg(
        F.array(*words).alias("_words")
    )
    is_set = F.get("_words", slot).bitwiseAND(_bit_mask(bit_index)) != 0
    condition = (first_word == F.col("_first_word")) & is_set
    return tuple(
        df.join(F.broadcast(bitmap), condition, how)
        for how in ("left_semi", "left_anti")
    )


def unpack_bitset(words: DataFrame, col_name: str) -> DataFrame:
    """Explode a bitset into one row per member, stored in ``col_name``."""
    return (
        words.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
        )
        .filter(F.getbit("bits", F.col(col_name)) == 1)
        .withColumn(col_name, F.col("word") * WORD_BITS + F.col(col_name))
        .drop("word", "bits")
    )


def bitset_runs(words: DataFrame) -> DataFrame:
    """Return the ``(first, last)`` members of each run within each word of a merged bitset."""
    bits = F.col("bits")

    def find_run_boundaries(shifted_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(shifted_bits))
        offsets = F.sequence(F.lit(0), F.lit(WORD_BITS - 1))
        set_offsets = F.filter(
            offsets, lambda offset: F.getbit(boundary_bits, offset) == 1
        )
        return F.transform(
            set_offsets, lambda offset: F.col("word") * WORD_BITS + offset
        )

    runs = F.arrays_zip(
        find_run_boundaries(F.shiftleft(bits, 1)),
        find_run_boundaries(F.shiftrightunsigned(bits, 1)),
    )
    # Fast path: nearly all words have every bit set, so they can skip the per-bit scan.
    full_run = F.arrays_zip(
        *[F.array(F.col("word") * WORD_BITS + end) for end in (0, WORD_BITS - 1)]
    )
    return words.select(F.inline(F.when(bits == -1, full_run).otherwise(runs))).toDF(
        "first", "last"
    )


def _bit_mask(member: Column) -> Column:
    offset = member.bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), offset)
