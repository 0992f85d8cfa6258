"""Block-based ledger queries: record counts as of a block, and the initial run's lookback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_div
from offerbook.functions.records import node
from offerbook.functions.times import HOUR
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.operators.skew import salted_join

# Lookback window for the initial run, and the assumed block interval.
HOURS_BACK = 24
BLOCK_SECONDS = 6.5

_MAX_BLOCK_SENTINEL = 2**63 - 1


def lookback_blocks(
    hours_back: float = HOURS_BACK, block_seconds: float = BLOCK_SECONDS
) -> int:
    """Estimate the number of whole blocks the chain produces in ``hours_back``."""
    return int(hours_back * HOUR // block_seconds)


def lookback_start(ledger: DataFrame, heads: DataFrame, num_blocks: int) -> Column:
    """Return the ledger length ``num_blocks`` before the highest polled block, or null if none."""
    head = heads.agg(F.max("block_number")).scalar()
    length = (
        ledger.filter(F.col("block_number") <= head - num_blocks)
        .agg(F.count("*"))
        .scalar()
    )
    return F.when(head.isNotNull(), length)


def count_as_of_block(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger length as of each polled block. A block of 0 or null means the latest."""
    block = F.col("block_number")
    probes = polls.select(
        "poll_id",
        block,
        F.when(block != 0, block).otherwise(_MAX_BLOCK_SENTINEL).alias("block"),
    )
    lengths = _with_ledger_length(probes, ledger, ["poll_id"])
    return lengths.select("poll_id", "block_number", "ledger_length")


def lookback_calibration(
    heads: DataFrame,
    ledger: DataFrame,
    hours_back: float = HOURS_BACK,
    block_seconds: float = BLOCK_SECONDS,
) -> DataFrame:
    """For each poll, count the records an initial run would miss by assuming ``block_seconds``.

    The assumed block is compared with the one actually polled ``hours_back`` earlier. A negative
    ``missed_records`` means that the run would read more than it needs.
    """
    polls = heads.filter(F.col("block_number") > 0)
    compared = _with_earlier_block(
        polls, int(hours_back * HOUR), "true_block"
    ).withColumn(
        "assumed_block",
        F.col("block_number") - lookback_blocks(hours_back, block_seconds),
    )
    group_cols = ["poll_id", "assumed_block", "true_block"]
    signed_blocks = F.create_map(F.lit(1), "assumed_block", F.lit(-1), "true_block")
    probes = compared.select(
        *group_cols, F.explode(signed_blocks).alias("sign", "block")
    )
    return (
        _with_ledger_length(probes, ledger, ["poll_id", "sign"])
        .groupBy(*group_cols)
        .agg(F.sum(F.col("sign") * F.col("ledger_length")).alias("missed_records"))
    )


def date_undated_requests(ledger: DataFrame, heads: DataFrame) -> DataFrame:
    """Impute missing request timestamps from the surrounding blocks.

    A block is an anchor if one of its requests has a timestamp or, as a fallback, if it was polled.
    The estimate is linearly interpolated between the nearest anchors on either side. If only one
    side has an anchor, its timestamp is used.
    """
    block = F.col("block_number")
    created_at = F.col("createdAt")
    polls = heads.filter((block > 0) & (F.col("block_time") > 0)).select(
        block, "block_time"
    )
    anchor_time = F.coalesce(
        F.min(F.when(created_at != 0, created_at)), F.min("block_time")
    )
    blocks = (
        ledger.select(block, created_at)
        .unionByName(polls, allowMissingColumns=True)
        .groupBy(block)
        .agg(anchor_time.alias("time"), F.bool_or(created_at == 0).alias("wanted"))
    )
    # Bitwise NOT reverses the sort order, so the next anchor is also a running maximum.
    for side, sort_key in (("before", block), ("after", F.bitwise_not(block))):
        anchored = blocks.withColumn(
            "own", F.when(F.col("time").isNotNull(), F.array(sort_key, "time"))
        )
        filled = with_preceding_aggregates(anchored, [sort_key], maxima={side: "own"})
        blocks = filled.withColumn(side, F.coalesce("own", side))

    prev_anchor = F.col("before")
    next_anchor = F.col("after")
    low = prev_anchor[0]
    high = F.bitwise_not(next_anchor[0])
    numerator = (next_anchor[1] - prev_anchor[1]).cast("decimal(19, 0)") * (block - low)
    interpolated = F.when(high > low, prev_anchor[1] + floor_div(numerator, high - low))
    estimates = blocks.filter("wanted").select(
        block,
        low.alias("block_before"),
        high.alias("block_after"),
        F.coalesce(interpolated, prev_anchor[1], next_anchor[1]).alias("estimated_at"),
    )
    undated = ledger.filter(created_at == 0).select("dpRequestId", node(), block)
    imputed = salted_join(undated, estimates, ["block_number"], spread_by="dpRequestId")
    return imputed.select("dpRequestId", "dproc", *estimates.columns)


def _with_ledger_length(
    probes: DataFrame, ledger: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the record count as of each probe's ``block``, as a running sum of per-block counts."""
    block_counts = ledger.groupBy(F.col("block_number").alias("block")).agg(
        F.count("*").alias("added")
    )
    timeline = probes.withColumn("is_probe", F.lit(True)).unionByName(
        block_counts.withColumn("is_probe", F.lit(False)), allowMissingColumns=True
    )
    cumulative = with_preceding_aggregates(
        timeline, ["block", "is_probe", *key_cols], {"ledger_length": "added"}
    )
    return cumulative.filter("is_probe").select(*probes.columns, "ledger_length")


def _with_earlier_block(
    polls: DataFrame, lag_seconds: int, output_col: str
) -> DataFrame:
    """As-of join each poll to the block of the latest poll at least ``lag_seconds`` earlier."""
    payload = F.array("polled_at", "poll_id", "block_number").alias("answer")
    candidates = polls.select("poll_id", F.col("polled_at").alias("at"), payload)
    probes = polls.select(
        "poll_id", (F.col("polled_at") - lag_seconds).alias("at"), "block_number"
    )
    timeline = probes.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False)), allowMissingColumns=True
    )
    return (
        with_preceding_aggregates(
            timeline, ["at", "asks", "poll_id"], maxima={"earlier": "answer"}
        )
        .filter(F.col("asks") & F.col("earlier").isNotNull())
        .select("poll_id", "block_number", F.col("earlier")[2].alias(output_col))
    )
