"""Batch point lookups implemented as joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.operators import bitsets
from offerbook.operators.skew import salted_join
from offerbook.schemas import RECORD_SCHEMA


def request_lookup(records: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the records whose ``dpRequestId`` is in ``ids_df``, ignoring duplicate lookup ids."""
    distinct_ids_df = ids_df.select("dpRequestId").distinct()
    return records.join(distinct_ids_df, "dpRequestId", "left_semi").select(
        *RECORD_SCHEMA.names
    )


def request_exists(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Set each lookup's ``found_id`` to its ``wanted_id`` if the store has that ``id``, else 0."""
    wanted_id = F.col("wanted_id")
    probes_df = lookups.withColumn("word", bitsets.word_index(wanted_id))
    joined_df = salted_join(
        probes_df, bitsets.packed(stored, "id"), ["word"], "lookup_no", "left"
    )
    found_id = F.when(bitsets.has_member_bit(wanted_id), wanted_id).otherwise(0)
    return joined_df.select("lookup_no", wanted_id, found_id.alias("found_id"))
