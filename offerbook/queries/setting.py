"""Default timestamps and scratch table helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerbook.plans.refresh import Site
from offerbook.scratch import new_scratch_path
from offerbook.sources.datasets import SCHEMAS, get_dataset_path, read_dataset
from offerbook.sources.ledger import ArchivedLedger
from offerbook.sources.tables import KeyedTable, Table

# 2024-01-31 12:00 UTC, for queries that ingest the ledger or the feed.
SYNC_TIME = 1706702400
# 2024-01-26 12:00 UTC, for queries that report on the existing store.
REPORT_TIME = 1706270400
# 2024-01-12 00:00 UTC. Models are trained on data before this time.
TRAINING_CUTOFF = 1705017600
# 2024-01-01 00:00 UTC. Records before this time are eligible for archiving.
ARCHIVE_CUTOFF = 1704067200


def read_stored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests in the main store."""
    return read_dataset(spark, data_dir, "dp_requests")


def load_archived_ledger(spark: SparkSession, data_dir: str) -> ArchivedLedger:
    """Load the archived ledger used as the sync source."""
    return ArchivedLedger(read_dataset(spark, data_dir, "ledger_requests"))


def create_table(spark: SparkSession, name: str, schema: StructType) -> Table:
    """Return a table at a new scratch path, without writing any data."""
    return Table(spark, new_scratch_path(spark, name), schema)


def create_keyed_table(
    spark: SparkSession, name: str, schema: StructType, keys: Sequence[str]
) -> KeyedTable:
    """Return a keyed table at a new scratch path, without writing any data."""
    return KeyedTable(spark, new_scratch_path(spark, name), schema, keys)


def create_table_from_dataset(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Create a writable scratch table seeded with an input dataset."""
    return create_table(spark, name, SCHEMAS[name]).adopt(
        get_dataset_path(data_dir, name)
    )


def create_empty_site(spark: SparkSession) -> Site:
    """Create a site with no existing state in a new scratch directory."""
    return Site.in_folder(spark, new_scratch_path(spark, "site"))


def create_site_from_datasets(spark: SparkSession, data_dir: str) -> Site:
    """Create a site whose store and node table are seeded with the input datasets."""
    site = create_empty_site(spark)
    site.store.adopt(get_dataset_path(data_dir, "dp_requests"))
    site.nodes.adopt(get_dataset_path(data_dir, "dp_unique_requests"))
    return site
