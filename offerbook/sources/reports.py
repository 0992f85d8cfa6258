"""File exports for spreadsheets and dashboards: tab-separated reports and JSON documents."""

from datetime import UTC, datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from offerbook.schemas import REPORT_SCHEMA, build_schema
from offerbook.scratch import observe_metrics
from offerbook.sources.folders import Folder

# Report name and CSV dialect: tab-separated, with a header, CRLF line endings and doubled quotes.
REPORT_NAME_FORMAT = "orders-%d-%m-%Y_%H-%M.csv"
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\r\n", "emptyValue": ""}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

HISTORY_DIR_NAME = "history"
NODE_DOCUMENTS_DIR_NAME = "nodes"
DAILY_REPORTS_SCHEMA = build_schema(build_schema(utc_day=DateType()), REPORT_SCHEMA)


class Report(NamedTuple):
    """The path and row count of a written report."""

    path: str
    rows: int


def format_report_name(as_of: int, time_zone: str = "UTC") -> str:
    """Return the report name for the timestamp ``as_of``, given in epoch seconds."""
    return (
        datetime.fromtimestamp(as_of, UTC)
        .astimezone(ZoneInfo(time_zone))
        .strftime(REPORT_NAME_FORMAT)
    )


def write_report(
    df: DataFrame, output_dir: str, name: str, parts: int | None = None
) -> Report:
    """Publish a report to the directory ``output_dir/name``.

    Every part file starts with the header, and an empty report contains only the header.
    ``parts`` sets the number of output files, for consumers that require a specific count.
    """
    df = df.select(*REPORT_SCHEMA.names)
    df, observation = observe_metrics(
        df.repartition(parts) if parts else df, n=F.count("*")
    )
    folder = Folder(df.sparkSession, output_dir)
    with folder.edition(name) as staging_path:
        df.write.options(**_CSV_WRITE_OPTIONS).csv(staging_path)
    return Report((folder / name).path, observation.get["n"])


def write_daily_reports(df: DataFrame, output_dir: str) -> str:
    """Publish one report per ``utc_day`` under ``output_dir/history`` and return that path."""
    rebalanced_df = df.select(*DAILY_REPORTS_SCHEMA.names).hint("rebalance", "utc_day")
    folder = Folder(df.sparkSession, output_dir)
    with folder.edition(HISTORY_DIR_NAME) as staging_path:
        rebalanced_df.write.options(**_CSV_WRITE_OPTIONS).partitionBy("utc_day").csv(
            staging_path
        )
    return (folder / HISTORY_DIR_NAME).path


def write_node_documents(df: DataFrame, output_dir: str) -> str:
    """Publish ``df`` as JSON Lines under ``output_dir/nodes`` and return that path."""
    folder = Folder(df.sparkSession, output_dir)
    with folder.edition(NODE_DOCUMENTS_DIR_NAME) as staging_path:
        df.write.json(staging_path)
    return (folder / NODE_DOCUMENTS_DIR_NAME).path


def read_report(
    spark: SparkSession, path: str, schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Read a report and validate its header. Empty addresses become empty strings, not nulls."""
    df = spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
    return df.fillna({"dproc": ""}).select(*schema.names)
