"""Helpers for building test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offerbook.schemas import NUMERIC_COLUMNS, OFFER_COLUMNS, REQUESTS_SCHEMA
from offerbook.sources.datasets import SCHEMAS, get_dataset_path

HOUR, DAY = 3600, 86400
NEW_YEAR = 1704067200


def make_address(hex_digits: str) -> str:
    """Build a fake wallet address by repeating the given hex digits."""
    return "0x" + (hex_digits * 40)[:40]


def request(
    index, node="a", at=NEW_YEAR + 1, offer=(1, 2, 3, 4, 60, 5), **values
) -> dict:
    """Build a request row that fits the store, feed and ledger schemas."""
    return {
        "id": None if index is None else index + 1,
        "dpRequestId": index,
        "dproc": make_address(node),
        **dict(zip(OFFER_COLUMNS, offer)),
        "status": 0,
        "createdAt": at,
        "local_created_at": at + 60,
        "block_number": 100 + (index or 0),
        **values,
    }


def call(call_id, index, error=None, run_no=1, at=NEW_YEAR, elapsed_ms=10) -> dict:
    return {
        "call_id": call_id,
        "dpRequestId": index,
        "run_no": run_no,
        "called_at": at,
        "elapsed_ms": elapsed_ms,
        "error": error,
    }


def encode(record: dict) -> str:
    """Encode a record as the hex payload that the source sends."""
    words = [int(record["dproc"], 16), *(record[name] for name in NUMERIC_COLUMNS)]
    return "0x" + "".join(f"{word:064x}" for word in words)


def create_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=REQUESTS_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            get_dataset_path(data_dir, name),
        )
    return str(data_dir)


def collect_dicts(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df, name="dpRequestId") -> list:
    return [value for (value,) in collect_sorted_tuples(df, name)]


def run_sql(statement: str, data_dir) -> list[dict]:
    return _run_sql(statement, data_dir).to_pylist()


def assert_matches_sql(df, statement: str, data_dir) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = _run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _run_sql(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_dataset_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def non_float_sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    return sorted(table.to_pylist(), key=non_float_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
