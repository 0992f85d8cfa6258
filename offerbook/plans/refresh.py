"""The two pipeline entry points: sync and report, or report only."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from offerbook.operators.nodes import (
    active_nodes,
    combine_rollups,
    merge_nodes,
    node_rollup,
    format_report_rows,
)
from offerbook.plans.archive import Archive
from offerbook.plans.rollup import refresh_rollup_incrementally
from offerbook.plans.sync import Sync, SyncSettings
from offerbook.schemas import NODES_SCHEMA, REQUESTS_SCHEMA
from offerbook.scratch import scratch_scope
from offerbook.sources.database import Database, DatabaseTable
from offerbook.sources.ledger import Ledger
from offerbook.sources.reports import format_report_name, write_report
from offerbook.sources.tables import KeyedTable, Storage, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """Storage locations for one deployment's requests, node table and reports.

    If a ``rollup`` table is set, each run aggregates only the requests added since the previous
    run. This requires a file-based store.
    """

    store: Storage
    nodes: Storage
    documents: str
    archive: Archive
    rollup: KeyedTable | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "Site":
        """Return a site with Parquet tables and reports under ``base_dir``."""
        return cls(
            Table(spark, f"{base_dir}/dp_requests", REQUESTS_SCHEMA),
            Table(spark, f"{base_dir}/dp_unique_requests", NODES_SCHEMA),
            f"{base_dir}/documents",
            Archive.in_folder(spark, f"{base_dir}/archive"),
            KeyedTable(spark, f"{base_dir}/rollup", NODES_SCHEMA, ["dproc"]),
        )

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: Database, base_dir: str
    ) -> "Site":
        """Return a site with tables in a relational database and reports under ``base_dir``."""
        return cls(
            DatabaseTable(spark, database, "dp_requests", REQUESTS_SCHEMA),
            DatabaseTable(
                spark, database, "dp_unique_requests", NODES_SCHEMA, keyed=False
            ),
            f"{base_dir}/documents",
            Archive.in_folder(spark, f"{base_dir}/archive"),
        )

    def create(self) -> "Site":
        """Create the request and node tables if they do not exist."""
        self.store.create()
        self.nodes.create()
        return self


@dataclass(frozen=True)
class ReportSettings:
    """Settings for building the node table and the report.

    Attributes:
        pick: Strategy for selecting the request that supplies a node's offer; see `node_rollup`.
        zone: Time zone of the report's name and timestamps. The reporting day is always a UTC day.
        updated_from: Source column for ``updated_at``; see `format_report_rows`.
        parts: Number of report files. Defaults to one per Spark task.
    """

    pick: str = "default"
    zone: str = "UTC"
    updated_from: str = "updated_at"
    parts: int | None = None


@dataclass(frozen=True)
class RunSummary:
    """Results of a run. The last two fields are ``None`` if the run did not sync."""

    report_path: str
    total_nodes: int
    active_nodes: int
    added_requests: int | None = None
    percent_done: int | None = None


def refresh_report(
    site: Site,
    ledger: Ledger,
    as_of: int,
    sync_settings: SyncSettings = SyncSettings(),
    report_settings: ReportSettings = ReportSettings(),
    dead_letters: Storage | None = None,
) -> RunSummary:
    """Sync the store, backfill gaps, refresh the node table and report yesterday's active nodes."""
    sync = Sync(site.create().store, ledger, as_of, sync_settings, dead_letters)
    with scratch_scope(site.store.spark):
        added_count = sync.catch_up()
    percent = sync.percent_done(ledger.length())
    log.info(
        "added %d requests; the store has come through %d%% of the ledger",
        added_count,
        percent,
    )
    return replace(
        export_report(site, as_of, report_settings),
        added_requests=added_count,
        percent_done=percent,
    )


def export_report(
    site: Site, as_of: int, report_settings: ReportSettings = ReportSettings()
) -> RunSummary:
    """Refresh the node table without syncing the store, and report yesterday's active nodes."""
    total_nodes = upsert_nodes(site.create(), report_settings.pick)
    active_df = active_nodes(site.nodes.read(), site.store.read(), as_of)
    report = write_report(
        format_report_rows(
            active_df, report_settings.zone, report_settings.updated_from
        ),
        site.documents,
        format_report_name(as_of, report_settings.zone),
        report_settings.parts,
    )
    log.info("%d of %d nodes were active: %s", report.rows, total_nodes, report.path)
    return RunSummary(report.path, total_nodes, report.rows)


def upsert_nodes(site: Site, pick: str = "default") -> int:
    """Atomically merge the latest rollup into the node table and return the total node count."""
    has_archive = not site.archive.requests.is_new()
    if has_archive and pick != "default":
        raise ValueError("archived requests are rolled up under the default pick only")
    archived_rollup = site.archive.settled_rollup(site.store) if has_archive else None
    if site.rollup is not None and pick == "default":
        refresh_rollup_incrementally(site.rollup, site.store)
        latest_rollup = site.rollup.read()
    else:
        latest_rollup = node_rollup(site.store.read(), pick)
    if has_archive:
        latest_rollup = combine_rollups(latest_rollup.union(archived_rollup))
    return site.nodes.replace(merge_nodes(site.nodes.read(), latest_rollup))


def archive_old_requests(site: Site, cutoff: int) -> None:
    """Archive the requests created before ``cutoff`` and refresh the node table.

    Nodes keep their all-time aggregates. Reports read activity from the store only, so the cutoff
    should precede any day that has yet to be reported.
    """
    site.archive.take_from(site.create().store, cutoff)
    upsert_nodes(site)
