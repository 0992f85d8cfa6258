"""Salted equi-joins for data with skewed join keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from offerbook.functions.numbers import constant_array
from offerbook.scratch import materialize
from offerbook.session import get_shuffle_partitions

_SALT_COL = "_salt"
_SALT_BUCKETS_COL = "_shares"
_MAX_SALT_BUCKETS = 1024
_ROWS_PER_SALT_BUCKET = 128


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` table that has few rows per key.

    Hot keys are detected in one pass. Their rows are salted by the hash of ``spread_by``, and
    their lookup rows are replicated once per salt bucket; other keys join as usual.
    The salt is deterministic, so a retried task assigns rows to the same buckets.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    num_quantiles = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS)
    hot_key_hashes = _find_frequent_values(df, F.hash(*keys), num_quantiles)
    num_buckets = F.lit(1)
    if hot_key_hashes:
        hashes, counts = (
            constant_array(list(values), IntegerType())
            for values in zip(*hot_key_hashes.items())
        )
        buckets_for_key = F.map_from_arrays(hashes, counts)[F.hash(*keys)]
        num_buckets = F.when(
            F.hash(*keys).isin(list(hot_key_hashes)), buckets_for_key
        ).otherwise(1)
    salted_df = _add_salt(df, spread_by, num_buckets)
    return salted_df.join(
        _replicate_per_salt(lookup, num_buckets), [*keys, _SALT_COL], how
    ).drop(_SALT_COL)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    Spark sizes a join by its inputs, but the output here can be far larger. Every key with more
    than a few rows is therefore salted, however small its share of the table, and the join always
    runs with one task per configured shuffle partition.
    """
    bucket_count = F.least(
        F.ceil(F.count("*") / _ROWS_PER_SALT_BUCKET), F.lit(_MAX_SALT_BUCKETS)
    ).alias(_SALT_BUCKETS_COL)
    hot_keys_df = materialize(
        left.groupBy(*keys).agg(bucket_count).filter(F.col(_SALT_BUCKETS_COL) > 1)
    )
    left, right = (df.join(hot_keys_df, list(keys), "left") for df in (left, right))
    num_buckets = F.coalesce(_SALT_BUCKETS_COL, F.lit(1))
    return (
        _add_salt(left, spread_by, num_buckets)
        .repartition(get_shuffle_partitions(left.sparkSession), *keys, _SALT_COL)
        .join(_replicate_per_salt(right, num_buckets).hint("merge"), [*keys, _SALT_COL])
        .drop(_SALT_COL, _SALT_BUCKETS_COL)
    )


def _add_salt(df: DataFrame, spread_by: str, num_buckets: Column) -> DataFrame:
    return df.withColumn(_SALT_COL, F.pmod(F.hash(spread_by), num_buckets))


def _replicate_per_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn(_SALT_COL, F.explode(F.sequence(F.lit(0), num_buckets - 1)))


def _find_frequent_values(
    df: DataFrame, column: Column, num_quantiles: int
) -> dict[int, int]:
    """Map each value that spans multiple evenly spaced quantiles to the number it spans."""
    probabilities = constant_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], DoubleType()
    )
    quantiles = df.agg(
        F.percentile_approx(column, probabilities, 4 * num_quantiles)
    ).first()[0]
    return {
        value: count for value, count in Counter(quantiles or []).items() if count > 1
    }
