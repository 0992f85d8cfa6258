"""Compare each query with its reference SQL, where it has one, and check its execution plans."""

import re

import pytest

from offerbook.queries.catalog import all_queries, get_sql_statement
from offerbook.scratch import materialize
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_statement(query)
}

# Jobs that write output, so their work runs in plans other than that of the returned DataFrame.
MAIN_JOBS = """
    refresh_report export_report backfill_gaps append_new_requests fetch_outcomes sql_surface
    node_offer_history stream_sync running_node_state stream_fetch_health
""".split()


def pytest_generate_tests(metafunc):
    if "sample" in metafunc.fixturenames:
        selected_samples = metafunc.config.getoption("--sample")
        metafunc.parametrize(
            "sample", [None, *selected_samples], ids=["awkward", *selected_samples]
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(spark, request, awkward_dir, events, name, sample):
    data_dir = (
        str(request.getfixturevalue("samples") / sample) if sample else awkward_dir
    )
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_sql_statement(QUERIES_WITH_SQL[name]),
        data_dir,
    )
    assert events.unscalable_steps() == []


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_its_sql_when_planned_as_large(
    spark, as_if_large, awkward_dir, events, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir),
        get_sql_statement(QUERIES_WITH_SQL[name]),
        awkward_dir,
    )
    assert events.unscalable_steps() == []
    assert any("Exchange" in plan for plan in events.plans())


def test_plan_check_detects_unscalable_steps_before_materialization(spark, events):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    materialize(pairs_df.selectExpr("rank() OVER (ORDER BY id) AS place")).collect()
    assert events.unscalable_steps() == ["a cross join", "a window over all rows"]


@pytest.mark.parametrize("name", ["refresh_report", "active_nodes", "missing_ids"])
def test_main_queries_match_their_sql_on_sample_tables(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_sql_statement(QUERIES_WITH_SQL[name]),
        data_dir,
    )


def test_active_addresses_pushes_down_date_filter_and_prunes_columns(
    spark, awkward_dir, capsys
):
    QUERIES_WITH_SQL["active_addresses"](spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(createdAt,1706140800), LessThan(createdAt,1706227200)" in plan
    assert "ReadSchema: struct<dproc:string,createdAt:bigint>" in plan


def test_node_rollup_uses_single_hash_aggregation(spark, awkward_dir, capsys):
    QUERIES_WITH_SQL["node_rollup"](spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["top_nodes_per_day", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, capsys, name):
    all_queries()[name](spark, awkward_dir).explain()
    assert re.search(r"WindowGroupLimit .* Partial", capsys.readouterr().out)
