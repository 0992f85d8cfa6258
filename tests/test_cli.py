import json
from pathlib import Path

from offerbook import cli, schemas
from offerbook.queries.catalog import all_queries
from tests.support import DAY, NEW_YEAR, column, create_df, request, write_tables

AS_OF = NEW_YEAR + DAY + 60


def test_refresh_follow_compact_sql_and_export_end_to_end(spark, tmp_path, capsys):
    tables = {"ledger_requests": [request(0), request(3, "b", at=0)]}
    data_dir = write_tables(tmp_path, tables)
    home_args = ["--home", str(tmp_path / "home")]
    source_args = [
        "--archive",
        f"{data_dir}/ledger_requests.parquet",
        "--start-from-zero",
    ]
    cli.main(["refresh", *home_args, *source_args, "--as-of", str(AS_OF)])
    assert json.loads(capsys.readouterr().out) == {
        "report_path": f"{tmp_path}/home/documents/orders-02-01-2024_00-01.csv",
        "total_nodes": 2,
        "active_nodes": 1,
        "added_requests": 2,
        "percent_done": 150,
    }

    create_df(spark, [request(1)], schemas.FEED_SCHEMA).write.parquet(
        str(tmp_path / "landing")
    )
    cli.main(["follow", *home_args, "--landing", str(tmp_path / "landing")])
    cli.main(["compact", *home_args])
    assert len(capsys.readouterr().out.splitlines()) == 2

    cli.main(
        [
            "sql",
            *home_args,
            "SELECT * FROM store_gaps",
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert column(spark.read.parquet(str(tmp_path / "gaps"))) == [2]
    cli.main(["export", *home_args, "--as-of", str(AS_OF + DAY), "--pick", "first"])
    assert json.loads(capsys.readouterr().out)["active_nodes"] == 0


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "missing_count: How many records" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, {"dp_requests": [request(4711)]})
    cli.main(["query", "missing_count", "--data", data_dir])
    assert "|4711 " in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
