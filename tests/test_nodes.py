from pathlib import Path

import pytest

from offerbook.analytics.history import daily_report_history
from offerbook.operators import nodes
from offerbook.schemas import NODES_SCHEMA
from offerbook.sources.reports import (
    read_report,
    format_report_name,
    write_daily_reports,
    write_report,
)
from tests.awkward import EDGE_CASE_ADDRESSES
from tests.support import (
    DAY,
    HOUR,
    NEW_YEAR,
    make_address,
    column,
    create_df,
    request,
    collect_sorted_tuples,
)

AS_OF = NEW_YEAR + 2 * DAY + 12 * HOUR
HEADER = (
    b"id\tdpRequestId\tdproc\tcpuRequest\tmemoryRequest\tstorageRequest\tbandwidthRequest\t"
    b"duration\tminPrice\tstatus\tcreatedAt\tupdated_at\r\n"
)
REQUESTS = [
    request(0, "a", NEW_YEAR, (2, 4, 40, 1, 60, 1), status=2),
    request(1, "b", NEW_YEAR + DAY, (8, 16, 200, 1, 600, 3)),
    request(2, "A", NEW_YEAR + DAY + 1, (4, 8, 80, 2, 60, 1)),
    request(5, "c", NEW_YEAR + 2 * DAY - 1, (1, 1, 10, 1, 30, 0), status=1),
    request(6, "d", NEW_YEAR + 2 * DAY, (255, 255, 255, 255, 65535, 255)),
    request(8, "c", NEW_YEAR + 2 * DAY + HOUR, (2, 2, 20, 1, 30, 0)),
    request(9, "e", 0, (0, 0, 0, 0, 0, 0)),
]


@pytest.fixture(scope="module")
def stored(spark):
    return create_df(spark, REQUESTS)


def read_report_bytes(path: str) -> bytes:
    return b"".join(part.read_bytes() for part in Path(path).glob("part-*"))


def test_rollup_takes_latest_offer_and_max_status(stored):
    columns = ("id", "cpuRequest", "status", "createdAt", "updated_at", "nodes_count")
    assert collect_sorted_tuples(nodes.node_rollup(stored), *columns) == [
        (2, 8, 0, NEW_YEAR + DAY, NEW_YEAR + DAY, 1),
        (3, 4, 2, NEW_YEAR, NEW_YEAR + DAY + 1, 2),
        (7, 255, 0, NEW_YEAR + 2 * DAY, NEW_YEAR + 2 * DAY, 1),
        (9, 2, 1, NEW_YEAR + 2 * DAY - 1, NEW_YEAR + 2 * DAY + HOUR, 2),
        (10, 0, 0, 0, 0, 1),
    ]


def test_rollup_rejects_invalid_pick_argument(stored):
    with pytest.raises(ValueError, match="pick must be"):
        nodes.node_rollup(stored, "any")


def test_combined_partial_rollups_equal_full_rollup(spark, stored):
    first_rollup_df, second_rollup_df = (
        nodes.node_rollup(create_df(spark, REQUESTS[start::3])) for start in (1, 2)
    )
    partial_rollups_df = first_rollup_df.union(second_rollup_df).union(
        nodes.node_rollup(create_df(spark, REQUESTS[::3]))
    )
    assert collect_sorted_tuples(
        nodes.combine_rollups(partial_rollups_df)
    ) == collect_sorted_tuples(nodes.node_rollup(stored))


def test_previous_day_filter_excludes_midnight_boundaries(stored):
    active_df = nodes.active_nodes(nodes.node_rollup(stored), stored, AS_OF)
    assert column(nodes.filter_previous_day_requests(stored, AS_OF)) == [2, 5]
    assert collect_sorted_tuples(active_df, "dproc", "dpRequestId") == [
        (make_address("a"), 2),
        (make_address("c"), 8),
    ]


def test_merge_nodes_is_idempotent(spark, stored):
    existing_rows = [
        request(index, node, updated_at=1, nodes_count=99)
        for index, node in [(70, "A"), (71, "f"), (72, "F")]
    ]
    merged_df = nodes.merge_nodes(
        create_df(spark, existing_rows, NODES_SCHEMA), nodes.node_rollup(stored)
    )
    assert column(merged_df) == [1, 2, 6, 8, 9, 72]
    assert collect_sorted_tuples(
        nodes.merge_nodes(merged_df, nodes.node_rollup(stored))
    ) == collect_sorted_tuples(merged_df)


def test_report_timestamps_use_configured_time_zone_and_column(stored):
    report_df = nodes.format_report_rows(
        nodes.node_rollup(stored), "Asia/Kolkata", "local_created_at"
    )
    timestamps_by_address = {
        row.dproc: (row.createdAt, row.updated_at) for row in report_df.collect()
    }
    assert timestamps_by_address[make_address("a")] == (
        "2024-01-01T05:30:00",
        "2024-01-02T05:31:01",
    )
    assert timestamps_by_address[make_address("e")][0] == "0"
    assert format_report_name(AS_OF) == "orders-03-01-2024_12-00.csv"
    assert format_report_name(AS_OF, "Asia/Kolkata") == "orders-03-01-2024_17-30.csv"


def test_report_is_tab_delimited_with_crlf_and_fully_overwritten(
    spark, stored, tmp_path
):
    report_df = nodes.format_report_rows(nodes.node_rollup(stored)).filter("id = 3")
    path = write_report(
        report_df, str(tmp_path / "documents"), "orders.csv", parts=1
    ).path
    expected_line = f"3\t2\t{make_address('a')}\t4\t8\t80\t2\t60\t1\t2\t2024-01-01T00:00:00\t2024-01-02T00:00:01"
    assert read_report_bytes(path) == HEADER + expected_line.encode() + b"\r\n"

    write_report(report_df.limit(0), str(tmp_path / "documents"), "orders.csv")
    assert read_report_bytes(path) == HEADER
    assert read_report(spark, path).count() == 0
    [backup_path] = (tmp_path / "documents" / "_replaced").iterdir()
    assert expected_line.encode() in read_report_bytes(backup_path)


def test_rerun_overwrites_daily_reports(stored, tmp_path):
    write_daily_reports(daily_report_history(stored.filter("id < 4")), str(tmp_path))
    partitions = Path(
        write_daily_reports(daily_report_history(stored), str(tmp_path))
    ).glob("utc_day=*")
    reports = {partition.name: read_report_bytes(partition) for partition in partitions}
    assert all(report.startswith(HEADER) for report in reports.values())
    line_counts = {name: report.count(b"\r\n") for name, report in reports.items()}
    assert line_counts == {"utc_day=2024-01-02": 3, "utc_day=2024-01-03": 2}


def test_report_round_trips_malformed_addresses(spark, tmp_path):
    # Synthetic addresses that are deliberately malformed.
    addresses = [
        *EDGE_CASE_ADDRESSES,
        '"',
        '""',
        "\r",
        "a\r\nb",
        "\n",
        " ",
        "#x",
        "\0",
        '\\"',
    ]
    addresses += ["null", "x" * 9000]
    stored_df = create_df(
        spark,
        [request(index, dproc=address) for index, address in enumerate(addresses)],
    )
    report_df = nodes.format_report_rows(nodes.node_rollup(stored_df))
    path = write_report(report_df, str(tmp_path), "orders.csv").path
    assert collect_sorted_tuples(read_report(spark, path)) == collect_sorted_tuples(
        report_df
    )
