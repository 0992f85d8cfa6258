"""Input datasets in a data directory, each read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from offerbook import schemas

SCHEMAS = {
    "ledger_requests": schemas.LEDGER_SCHEMA,
    "dp_requests": schemas.REQUESTS_SCHEMA,
    "mirror_requests": schemas.REQUESTS_SCHEMA,
    "dp_unique_requests": schemas.NODES_SCHEMA,
    "request_feed": schemas.FEED_SCHEMA,
    "request_payloads": schemas.PAYLOADS_SCHEMA,
    "fetch_calls": schemas.FETCH_CALLS_SCHEMA,
    "id_lookups": schemas.ID_LOOKUPS_SCHEMA,
    "chain_heads": schemas.CHAIN_HEADS_SCHEMA,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_dataset_path(data_dir, name))
