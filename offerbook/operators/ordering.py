"""Row numbers and running aggregates over a global order, without a single-partition window.

Rows are range-partitioned into partitions of roughly equal size. Each partition is processed
independently, then combined with the totals of the preceding partitions. Only those totals, one
row per shuffle partition, are collected to the driver. The sort keys must define a total order,
which also lets rows with the same leading key spread across partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from offerbook.functions.numbers import constant_array
from offerbook.functions.times import day_number
from offerbook.schemas import LONG
from offerbook.scratch import materialize

RANGE_PARTITION_COL = "_slice"
_ROW_ORDINAL_COL = "_serial"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition id. Bounds are sampled, so callers must materialize the result."""
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_COL, F.spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a bigint column with consecutive global row numbers, starting at 1."""
    sorted_df = with_range_partition_id(df, order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumn(_ROW_ORDINAL_COL, F.monotonically_increasing_id())
    )
    partition_counts = partitioned_df.groupBy(RANGE_PARTITION_COL).count().collect()
    # The low 33 bits of monotonically_increasing_id hold the row's index within its partition.
    index_in_partition = F.col(_ROW_ORDINAL_COL).bitwiseAND(2**33 - 1)
    row_number = (
        _combine_preceding_totals(partition_counts, "count", sum, 0, LONG)
        + index_in_partition
        + 1
    )
    return partitioned_df.withColumn(output_col, row_number).drop(
        RANGE_PARTITION_COL, _ROW_ORDINAL_COL
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows, excluding the current row.

    Both mappings go from output column name to source column name. Sums take integers and start
    at 0. Maxima take integers or integer arrays and start at null.
    """
    sums, maxima = sums or {}, maxima or {}
    partitioned_df = materialize(with_range_partition_id(df, order_by))
    partition_totals = (
        partitioned_df.groupBy(RANGE_PARTITION_COL)
        .agg(
            *[F.sum(source).alias(name) for name, source in sums.items()],
            *[F.max(source).alias(name) for name, source in maxima.items()],
        )
        .collect()
    )
    preceding_window = (
        Window.partitionBy(RANGE_PARTITION_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {}
    for name, source in sums.items():
        local_sum = F.coalesce(F.sum(source).over(preceding_window), F.lit(0))
        columns[name] = (
            _combine_preceding_totals(partition_totals, name, sum, 0, LONG) + local_sum
        )
    for name, source in maxima.items():
        preceding_max = _combine_preceding_totals(
            partition_totals, name, max, None, partitioned_df.schema[source].dataType
        )
        columns[name] = F.greatest(preceding_max, F.max(source).over(preceding_window))
    return partitioned_df.withColumns(columns).drop(RANGE_PARTITION_COL)


def with_previous_value(
    df: DataFrame, key: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous row. Rows must be unique per key and second.

    The window is partitioned by day to limit skew from hot keys. Only the first and last row of
    each day then share a window partition, to carry values across day boundaries.
    """
    day = day_number(F.col(time_col))
    daily_window = Window.partitionBy(key, day).orderBy(time_col)
    lagged_df = df.withColumns(
        {
            output_col: F.lag(value).over(daily_window),
            "_next": F.lead(time_col).over(daily_window),
        }
    )
    is_interior_row = F.col(output_col).isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(key, F.when(is_interior_row, day)).orderBy(
        time_col
    )
    return lagged_df.withColumn(
        output_col, F.coalesce(output_col, F.lag(value).over(boundary_window))
    ).drop("_next")


def _combine_preceding_totals(
    partition_totals: list[Row],
    name: str,
    combine: Callable,
    initial: int | None,
    data_type: DataType,
) -> Column:
    """Return a column with the combined totals of all partitions before the row's own."""
    totals_by_partition = {
        row[RANGE_PARTITION_COL]: row[name] for row in partition_totals
    }
    prefix_totals = [initial]
    for partition_id in range(max(totals_by_partition, default=0)):
        values = [
            value
            for value in (prefix_totals[-1], totals_by_partition.get(partition_id))
            if value is not None
        ]
        prefix_totals.append(combine(values) if values else None)
    return constant_array(prefix_totals, data_type)[F.col(RANGE_PARTITION_COL)]
