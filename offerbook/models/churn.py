"""Churn prediction for recently active nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.functions.records import node
from offerbook.functions.times import DAY, day_number
from offerbook.models.linear import fit_logistic_regression, log_scaled
from offerbook.scratch import materialize

_LAST_WEEK_DAYS = 7


def node_churn_scores(
    requests: DataFrame,
    cutoff: int,
    recent_days: int = 28,
    inactive_days: int = 14,
    training_cutoffs: int = 4,
) -> DataFrame:
    """Score the churn risk of each node active in the ``recent_days`` before ``cutoff``.

    A node churns if it makes no requests in the following ``inactive_days``. The model is trained
    on earlier cutoffs whose labels were all known by ``cutoff``. ``churned`` is the observed
    outcome and does not affect the score.
    """
    day = day_number(F.col("createdAt") - cutoff).alias("day")
    daily_activity = materialize(
        requests.filter(
            (F.col("createdAt") > 0)
            & (F.col("createdAt") < cutoff + inactive_days * DAY)
        )
        .groupBy(node(), day)
        .agg(
            F.count("*").alias("made"),
            (F.max("createdAt") - cutoff).alias("last_second"),
        )
    )
    training_days = [-inactive_days * i for i in range(1, training_cutoffs + 1)]
    idle_days = F.col("idle_seconds") / DAY
    features = [
        log_scaled(idle_days),
        log_scaled("active_days"),
        log_scaled("active_days_last_week"),
        log_scaled(F.col("made") / F.col("active_days")),
        log_scaled(idle_days * F.col("active_days") / F.col("days_spanned")),
    ]
    score = fit_logistic_regression(
        _build_churn_features(
            daily_activity, training_days, recent_days, inactive_days
        ),
        features,
        F.col("churned"),
    )
    return _build_churn_features(
        daily_activity, [0], recent_days, inactive_days
    ).select("dproc", "idle_seconds", "churned", score.alias("churn_score"))


def _build_churn_features(
    daily_activity: DataFrame,
    cutoff_days: Sequence[int],
    recent_days: int,
    inactive_days: int,
) -> DataFrame:
    """Build features and the ``churned`` label for each recently active node as of each cutoff."""
    offset = F.col("day") - F.col("cutoff_day")
    before_cutoff = offset < 0
    last_second = F.max(F.when(before_cutoff, F.col("last_second")))
    days_spanned = F.max(F.when(before_cutoff, offset)) - F.min(offset) + 1
    return (
        daily_activity.withColumn("cutoff_day", F.explode(F.lit(list(cutoff_days))))
        .filter(offset.between(-recent_days, inactive_days - 1))
        .groupBy("dproc", "cutoff_day")
        .agg(
            (F.col("cutoff_day") * DAY - last_second).alias("idle_seconds"),
            F.count_if(before_cutoff).alias("active_days"),
            F.count_if(offset.between(-_LAST_WEEK_DAYS, -1)).alias(
                "active_days_last_week"
            ),
            days_spanned.alias("days_spanned"),
            F.sum(F.when(before_cutoff, F.col("made"))).alias("made"),
            F.bool_and(before_cutoff).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
