"""Range and set operations on request ids.

Ids are dense, so id sets are packed into bitsets. Comparing against a store then shuffles about
one row per 64 ids, and none of its payload columns.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from offerbook.functions.numbers import constant_array, floor_div, build_range_filter
from offerbook.operators import bitsets
from offerbook.operators.bitsets import WORD_BITS
from offerbook.scratch import materialize, observe_metrics

INDEX_COLUMN = "dpRequestId"

# For pruning, a batch's ids are grouped into buckets, then merged into a limited number of ranges.
_NUM_BUCKETS = 1024
_MAX_RANGES = 8


class Extent(NamedTuple):
    """The range and count of a set of distinct ids."""

    span: range
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "Extent":
        agg_exprs = [expr.alias(name) for name, expr in cls.figures().items()]
        return cls.from_figures(**df.agg(*agg_exprs).first().asDict())

    @staticmethod
    def figures() -> dict[str, Column]:
        """Return the aggregate expressions needed to build an extent."""
        return {
            "lowest": F.min(INDEX_COLUMN),
            "highest": F.max(INDEX_COLUMN),
            "count": F.count(INDEX_COLUMN),
        }

    @classmethod
    def from_figures(
        cls, lowest: int | None, highest: int | None, count: int
    ) -> "Extent":
        return cls(range(lowest, highest + 1) if count else range(0), count)

    def plus(self, other: "Extent") -> "Extent":
        """Return the combined extent of two disjoint id sets."""
        if not self.count or not other.count:
            return self if self.count else other
        start = min(self.span.start, other.span.start)
        stop = max(self.span.stop, other.span.stop)
        return Extent(range(start, stop), self.count + other.count)


def materialize_ids(ids_df: DataFrame) -> tuple[DataFrame, Extent]:
    """Materialize a set of distinct ids and compute their extent in the same pass."""
    ids_df, observation = observe_metrics(ids_df, **Extent.figures())
    return materialize(ids_df), Extent.from_figures(**observation.get)


def materialize_id_bitset(stored: DataFrame) -> tuple[DataFrame, Extent]:
    """Materialize a store's ids as a bitset and compute their extent in the same pass."""
    word_struct = F.struct("word", "bits")
    cardinality = F.sum(F.bit_count("bits"))
    bitset_df = bitsets.packed(stored, INDEX_COLUMN)
    bitset_df, observation = observe_metrics(
        bitset_df, low=F.min(word_struct), high=F.max(word_struct), count=cardinality
    )
    bitset_df = materialize(bitset_df)
    first_word, last_word, count = observation.get.values()
    if not count:
        return bitset_df, Extent(range(0), 0)
    start = (
        first_word.word * WORD_BITS
        + (first_word.bits & -first_word.bits).bit_length()
        - 1
    )
    stop = last_word.word * WORD_BITS + (last_word.bits % 2**WORD_BITS).bit_length()
    return bitset_df, Extent(range(start, stop), count)


def pack_ids(df: DataFrame) -> DataFrame:
    """Convert the ids of ``df`` to a bitset whose words are not yet merged."""
    return bitsets.to_bitset_words(df, INDEX_COLUMN)


def get_id_range(df: DataFrame, key: str = INDEX_COLUMN) -> range:
    """Return the range from the lowest to the highest id, or an empty range if there are no ids."""
    lowest, highest = df.agg(F.min(key), F.max(key)).first()
    return range(0) if lowest is None else range(lowest, highest + 1)


def split_range(id_range: range, num_splits: int) -> list[range]:
    """Split a range into at most ``num_splits`` consecutive, non-empty ranges of similar length."""
    boundaries = [
        id_range.start + (id_range.stop - id_range.start) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [range(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def split_range_at_multiples(id_range: range, size: int) -> Iterator[range]:
    """Split a non-empty range at the multiples of ``size``."""
    multiples = range(
        id_range.start - id_range.start % size + size, id_range.stop, size
    )
    return (
        range(*bounds)
        for bounds in pairwise(chain([id_range.start], multiples, [id_range.stop]))
    )


def split_range_by_quantiles(
    ids_df: DataFrame, id_range: range, num_splits: int
) -> list[range]:
    """Split ``id_range`` into at most ``num_splits`` ranges with roughly equal id counts."""
    boundaries = {id_range.start, id_range.stop}
    if id_range and num_splits > 1:
        probabilities = constant_array(
            [i / num_splits for i in range(1, num_splits)], DoubleType()
        )
        quantiles = ids_df.agg(
            F.percentile_approx(INDEX_COLUMN, probabilities, 100 * num_splits)
        ).first()[0]
        boundaries.update(
            quantile + 1 for quantile in quantiles if quantile in id_range
        )
    return [range(*bounds) for bounds in pairwise(sorted(boundaries))]


def filter_by_id_range(
    df: DataFrame, id_range: range, key: str = INDEX_COLUMN
) -> DataFrame:
    """Keep the rows whose id is in ``id_range``, using a filter that supports predicate pushdown."""
    return df.filter(F.col(key).between(id_range.start, id_range.stop - 1))


def prune_to_batch_ranges(
    stored: DataFrame, batch_df: DataFrame, key: str = INDEX_COLUMN
) -> DataFrame:
    """Prune a store to the id ranges that cover a batch, using predicate pushdown.

    A few late-arriving ids can extend a batch's id range across the whole store. The widest
    intervals with no batch ids are therefore excluded, so that the scan skips their files.
    """
    id_range = get_id_range(batch_df, key)
    bucket = floor_div(F.col(key), (id_range.stop - id_range.start) // _NUM_BUCKETS + 1)
    bucket_bounds = (
        batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).dropna().collect()
    )
    return stored.filter(
        build_range_filter(F.col(key), [row[1:] for row in bucket_bounds], _MAX_RANGES)
    )


def filter_new_records(
    df: DataFrame,
    stored: DataFrame,
    per_id: Callable[[DataFrame], DataFrame] = lambda x: x,
    key: str = INDEX_COLUMN,
) -> DataFrame:
    """Return the rows whose id is not in ``stored``, reduced to one row per id by ``per_id``.

    The new ids are materialized first so that the planner knows their size. The join runs after
    ``per_id``, which removes key skew, and reuses its shuffle.
    """
    new_ids_bitset_df = bitsets.difference(
        bitsets.to_bitset_words(df, key), bitsets.to_bitset_words(stored, key)
    )
    new_ids_df = materialize(bitsets.unpack_bitset(new_ids_bitset_df, "wanted_id"))
    return per_id(df).join(new_ids_df, F.col(key) == F.col("wanted_id"), "left_semi")


def subtract_packed_ids(df: DataFrame, bitset_df: DataFrame) -> DataFrame:
    """Return the distinct ids of ``df`` that are not in ``bitset_df``."""
    return bitsets.unpack_bitset(
        bitsets.difference(pack_ids(df), bitset_df), INDEX_COLUMN
    )


def find_missing_ids_in_range(id_range: range, bitset_df: DataFrame) -> DataFrame:
    """Return the ids in ``id_range`` that are not in ``bitset_df``."""
    words_df = bitset_df.sparkSession.range(
        id_range.start // WORD_BITS, -(-id_range.stop // WORD_BITS)
    )
    full_bitset_df = words_df.select(
        F.col("id").alias("word"), F.lit(-1).cast("long").alias("bits")
    )
    return filter_by_id_range(
        bitsets.unpack_bitset(
            bitsets.difference(full_bitset_df, bitset_df), INDEX_COLUMN
        ),
        id_range,
    )


def get_run_boundaries(df: DataFrame) -> DataFrame:
    """Encode runs of consecutive ids as ``(at, step)``: +1 at the start, -1 just past the end.

    A run that crosses a word boundary is split there, producing steps that cancel out.
    """
    offset = F.col("offset")

    def get_bit(position: Column) -> Column:
        return F.when(
            position.between(0, WORD_BITS - 1), F.getbit("bits", position)
        ).otherwise(0)

    boundary_id = F.try_add(F.col("word") * WORD_BITS, offset)
    return (
        bitsets.packed(df, INDEX_COLUMN)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS))))
        .select(
            boundary_id.alias("at"),
            (get_bit(offset) - get_bit(offset - 1)).alias("step"),
        )
        .filter((F.col("step") != 0) & F.col("at").isNotNull())
    )
