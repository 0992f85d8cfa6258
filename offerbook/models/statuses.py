"""Prediction of stale stored statuses, used to prioritise expensive re-reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.models.linear import fit_logistic_regression, log_scaled
from offerbook.schemas import OFFER_COLUMNS
from offerbook.scratch import materialize


def status_change_scores(
    stored: DataFrame, ledger: DataFrame, cutoff: int
) -> DataFrame:
    """Score how likely each request stored with status 0 is to have changed status.

    Requests created at or after ``cutoff`` are scored. The model is trained on earlier ones, using
    the offer and the request's age at ingestion. ``changed`` is returned for evaluation only.
    """
    open_requests = stored.filter(
        (F.col("status") == 0) & (F.col("createdAt") != 0)
    ).select("dpRequestId", "createdAt", "local_created_at", *OFFER_COLUMNS)
    labels = ledger.select("dpRequestId", (F.col("status") != 0).alias("changed"))
    examples = materialize(open_requests.join(labels, "dpRequestId"))
    features = [
        *[F.col(name) for name in OFFER_COLUMNS],
        *[log_scaled(name) for name in OFFER_COLUMNS],
        # Coarse buckets let most examples deduplicate, so training barely grows with the store.
        F.floor(log_scaled(F.col("local_created_at") - F.col("createdAt"))),
    ]
    score = fit_logistic_regression(
        examples.filter(F.col("createdAt") < cutoff), features, F.col("changed")
    )
    return examples.filter(F.col("createdAt") >= cutoff).select(
        "dpRequestId", "changed", score.alias("change_score")
    )
