"""Market price estimation for a node's resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.analytics.offers import current_offers
from offerbook.functions.numbers import clamp
from offerbook.models.linear import fit_linear_regression
from offerbook.schemas import CAPACITY_COLUMNS, SOURCE_BITS
from offerbook.scratch import materialize

# Addresses ending in one of these digits (a quarter of the total) are held out from training.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")


def offer_price_estimates(requests: DataFrame) -> DataFrame:
    """Return each node's asking price and the ``predicted_price`` for its current offer.

    The model is a base price plus a unit price for each resource. Use the ``held_out`` nodes
    to evaluate it on unseen offers.
    """
    offers = materialize(current_offers(requests)).withColumn(
        "held_out", F.right("dproc", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    )
    features = [F.col(name) for name in CAPACITY_COLUMNS]
    prediction = fit_linear_regression(
        offers.filter(~F.col("held_out")), features, F.col("minPrice")
    )
    price = clamp(prediction, 0, 2 ** SOURCE_BITS["minPrice"] - 1)
    return offers.select(
        "dproc", "held_out", "minPrice", price.alias("predicted_price")
    )
