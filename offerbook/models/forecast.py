"""Forecast of daily active nodes per core count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.analytics.activity import with_request_day
from offerbook.functions.numbers import clamp
from offerbook.functions.times import DAY, Day, day_number
from offerbook.scratch import materialize

# The fitted daily growth rate is damped by this factor, then clamped to the maximum below.
TREND_DAMPING = 0.5
MAX_DAILY_GROWTH = 0.02


def active_nodes_forecast(
    requests: DataFrame,
    first_day: Day,
    horizon_days: int = 14,
    level_days: int = 14,
    trend_days: int = 28,
) -> DataFrame:
    """Forecast ``horizon_days`` starting at ``first_day``, alongside the ``actual_nodes``.

    The baseline for each core count is its mean over the last ``level_days``. Most groups are too
    small to estimate a trend, so all use the network-wide growth rate over ``trend_days``.
    """
    offset_seconds = F.col("createdAt") - first_day.start
    day = F.col("day")
    nodes = F.col("nodes")
    in_window = F.col("createdAt").between(
        first_day.start - trend_days * DAY, first_day.start + horizon_days * DAY
    )
    counts = materialize(
        with_request_day(requests.filter(in_window))
        .groupBy("cpuRequest", day_number(offset_seconds).cast("int").alias("day"))
        .agg(F.count_distinct("dproc").alias("nodes"))
    )
    history = counts.filter(day < 0)
    levels = history.groupBy("cpuRequest").agg(
        (F.sum(F.when(day >= -level_days, nodes).otherwise(0)) / level_days).alias(
            "level"
        )
    )
    days_since_level = day + (level_days + 1) / 2
    forecast = F.col("level") * F.greatest(
        1 + _damped_growth_rate(history) * days_since_level, F.lit(0.0)
    )
    return (
        levels.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(counts, ["cpuRequest", "day"], "left")
        .select(
            "cpuRequest",
            F.date_from_unix_date(day + first_day.number).alias("utc_day"),
            F.coalesce(nodes, F.lit(0)).alias("actual_nodes"),
            forecast.alias("forecast_nodes"),
        )
    )


def _damped_growth_rate(history: DataFrame) -> Column:
    """Return the network's damped relative daily growth, excluding days with no chain activity."""
    totals = history.groupBy("day").agg(F.sum("nodes").alias("nodes"))
    growth_rate = F.coalesce(F.regr_slope("nodes", "day") / F.avg("nodes"), F.lit(0.0))
    return totals.agg(
        clamp(growth_rate * TREND_DAMPING, -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH)
    ).scalar()
