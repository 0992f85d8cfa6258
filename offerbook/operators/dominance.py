"""Dominance join: find the cheapest offers that meet or exceed a need in every dimension.

A direct join has only inequality conditions and would compare every need with every offer.
Instead, each dimension's values are ranked in descending order. As in a Fenwick tree, the first
``r`` ranks decompose into aligned blocks, one per set bit of ``r``, which turns the inequality
into an equi-join on block id. A need and an offer that covers it share exactly one combination of
blocks, called a cell. The highest-cardinality dimension is not decomposed; a window sweeps it
within each cell. The work is linear in needs plus offers, times a log factor per decomposed
dimension.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offerbook.functions.numbers import constant_array
from offerbook.schemas import INT, LONG
from offerbook.scratch import materialize


def cheapest_covering_offers(
    needs: DataFrame, offers: DataFrame, dimensions: Sequence[str], count: int
) -> DataFrame:
    """Return the ``count`` lowest ``cost`` values as ``best`` for each distinct satisfiable need.

    ``cost`` is any orderable column of ``offers``. The dimensions must have small integer types,
    because their distinct values are embedded in the query plan as literals.
    """
    needs = materialize(needs.select(*dimensions).distinct())
    distinct_values = (
        needs.agg(*[F.collect_set(name).alias(name) for name in dimensions])
        .first()
        .asDict()
    )
    sweep_col = max(dimensions, key=lambda name: len(distinct_values[name]))
    del distinct_values[sweep_col]
    cell_cols = [f"{name}_block" for name in distinct_values]
    join_keys = [*cell_cols, sweep_col]

    # Each explode multiplies the offers, so prune irrelevant ones before the next dimension.
    needs_df = needs
    offers_df = _top_n_by_cost(offers, dimensions, count)
    partition_cols = list(distinct_values)
    for i, (name, values) in enumerate(distinct_values.items()):
        needs_df = _explode_to_blocks(needs_df, name, values, _fenwick_prefix_blocks)
        offers_df = _explode_to_blocks(
            _drop_dominated_offers(offers_df, partition_cols, sweep_col, count),
            name,
            values,
            _fenwick_containing_blocks,
        )
        partition_cols[i], block_cols = cell_cols[i], cell_cols[: i + 1]
        offers_df = offers_df.join(
            materialize(needs_df.select(*block_cols).distinct()),
            block_cols,
            "left_semi",
        )
    sweep_df = _top_n_by_cost(offers_df, join_keys, count).unionByName(
        needs_df.select(*join_keys).distinct(), allowMissingColumns=True
    )
    matches_df = _with_running_lowest_costs(
        sweep_df, cell_cols, sweep_col, count
    ).filter(F.col("cost").isNull() & (F.size("best") > 0))
    # A need maps to one cell per combination of its blocks: at most 8 for each one-byte dimension.
    lowest_costs = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, count)
    return (
        needs_df.join(matches_df, join_keys)
        .groupBy(*dimensions)
        .agg(lowest_costs.alias("best"))
    )


def _top_n_by_cost(offers: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("cost"))
    return (
        offers.withColumn("place", row_number)
        .filter(F.col("place") <= count)
        .select(*keys, "cost")
    )


def _drop_dominated_offers(
    offers: DataFrame, partition_cols: Sequence[str], sweep_col: str, count: int
) -> DataFrame:
    """Drop an offer if ``count`` others in its partition are at least as large and as cheap."""
    cost_threshold = F.get("best", count - 1)
    ranked_df = _with_running_lowest_costs(offers, partition_cols, sweep_col, count)
    return ranked_df.filter(
        cost_threshold.isNull() | (F.col("cost") < cost_threshold)
    ).drop("best")


def _fenwick_prefix_blocks(rank: int, ranks: int) -> list[int]:
    """Return the blocks that cover the ranks up to ``rank``, each identified by its last rank."""
    return [rank >> bit << bit for bit in range(ranks.bit_length()) if rank >> bit & 1]


def _fenwick_containing_blocks(rank: int, ranks: int) -> list[int]:
    """Return the blocks that contain ``rank``. A block's length is the lowest set bit of its id."""
    blocks = []
    while rank <= ranks:
        blocks.append(rank)
        rank += rank & -rank
    return blocks


def _explode_to_blocks(
    df: DataFrame,
    dimension: str,
    values: list[int],
    get_blocks: Callable[[int, int], list[int]],
) -> DataFrame:
    """Explode each row into one row per block that ``get_blocks`` assigns it in one dimension."""
    rank_index = F.size(
        F.filter(constant_array(values, LONG), lambda value: value > F.col(dimension))
    )
    blocks_by_rank = [
        get_blocks(rank, len(values)) for rank in range(1, len(values) + 2)
    ]
    row_blocks = constant_array(blocks_by_rank, ArrayType(INT))[rank_index]
    return df.withColumn(f"{dimension}_block", F.explode(row_blocks))


def _with_running_lowest_costs(
    df: DataFrame, partition_cols: Sequence[str], sweep_col: str, count: int
) -> DataFrame:
    """Add the ``count`` lowest costs among the preceding rows of each partition as ``best``.

    Offers sort before needs with the same sweep value. Each pass computes a running minimum and
    carries the greater of that minimum and the row's candidate cost into the next pass.
    """
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(sweep_col), F.asc_nulls_last("cost"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best_cols = [f"best_{i}" for i in range(count)]
    candidate = F.col("contender")
    df = df.withColumn("contender", F.col("cost"))
    for best_col in best_cols:
        df = df.withColumn(best_col, F.min(candidate).over(preceding_window))
        both_not_null = candidate.isNotNull() & F.col(best_col).isNotNull()
        df = df.withColumn(
            "contender", F.when(both_not_null, F.greatest(candidate, best_col))
        )
    return df.select(
        *partition_cols,
        sweep_col,
        "cost",
        F.array_compact(F.array(*best_cols)).alias("best"),
    )
