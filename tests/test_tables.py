import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerbook.schemas import LONG, build_schema
from offerbook.scratch import materialize, new_scratch_path, scratch_scope
from offerbook.session import configured
from offerbook.sources import tables
from offerbook.sources.folders import Folder
from offerbook.sources.tables import (
    BrokenStreamError,
    ConcurrentWriteError,
    KeyedTable,
    Table,
)
from offerbook.streaming.batches import StreamSettings
from tests.support import create_df, collect_sorted_tuples

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)


def create_key_value_df(spark, *rows):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    ).coalesce(1)


def collect_stream(table, checkpoint_dir) -> list[tuple]:
    """Stream all available rows from a table, resuming from the checkpoint, and return them sorted."""
    rows = []
    settings = StreamSettings(str(checkpoint_dir))
    stream_df = table.read_stream(settings.checkpoint)
    settings.start(
        stream_df, lambda batch_df, _: rows.extend(collect_sorted_tuples(batch_df))
    ).awaitTermination()
    return sorted(rows)


def get_live_batch_names(table) -> list[str]:
    superseded_names = {Path(path).name for path in table.superseded_paths()}
    return [
        batch.name for batch in table.batches() if batch.name not in superseded_names
    ]


def copy_live_batches(table, target_dir) -> Table:
    """Copy a table without its superseded batches to simulate retention cleanup."""
    for name in get_live_batch_names(table):
        shutil.copytree(Path(table.folder.path, name), target_dir / name)
    return Table(table.spark, target_dir, table.schema)


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = Table(spark, tmp_path / "absent", KEY_VALUE_SCHEMA).read()
    assert df.schema == KEY_VALUE_SCHEMA and df.isEmpty()


def test_append_skips_duplicate_labels_and_empty_input(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert table.append(create_key_value_df(spark, (1, 1)), "monday") == 1
    assert table.append(create_key_value_df(spark, (2, 2)), "monday") == 0
    assert table.append(create_key_value_df(spark)) == 0
    assert collect_sorted_tuples(table.create().read()) == [(1, 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["00000001-append-monday"]
    with pytest.raises(ValueError, match="label"):
        table.append(create_key_value_df(spark, (3, 3)), "../elsewhere")


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.append(create_key_value_df(spark, (1, 1)))
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(
            table,
            spark.range(0, 100, 1, 2).select("id", failing_col).toDF("key", "value"),
        )
    assert collect_sorted_tuples(table.read()) == [(1, 1)]


def test_write_after_stale_read_raises_concurrent_write_error(spark, tmp_path):
    stale_writer, concurrent_writer = (
        Table(spark, tmp_path, KEY_VALUE_SCHEMA) for _ in range(2)
    )
    stale_writer.read()
    concurrent_writer.append(create_key_value_df(spark, (1, 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(create_key_value_df(spark, (1, 2)))
    assert collect_sorted_tuples(stale_writer.read()) == [(1, 1)]
    assert stale_writer.append(create_key_value_df(spark, (2, 2))) == 1


def test_adopted_files_are_read_in_place_and_never_modified(spark, tmp_path):
    create_key_value_df(spark, (1, 1)).write.parquet(str(tmp_path / "export"))
    original_files = sorted((tmp_path / "export").iterdir())
    table = Table(spark, tmp_path / "table", KEY_VALUE_SCHEMA).adopt(
        tmp_path / "export"
    )
    table.append(create_key_value_df(spark, (2, 2)))
    assert collect_sorted_tuples(table.read_appended()) == [(2, 2)]

    table.replace(table.read().withColumn("value", F.lit(0)))
    assert collect_sorted_tuples(table.adopt(tmp_path / "export").read()) == [
        (1, 0),
        (2, 0),
    ]
    assert sorted((tmp_path / "export").iterdir()) == original_files
    superseded_names = [Path(path).name for path in table.superseded_paths()]
    assert superseded_names == ["00000001-adopt", "00000002-append"]

    assert collect_stream(table, tmp_path / "checkpoint") == [(1, 0), (2, 0)]


def test_stream_reads_each_row_exactly_once_across_compaction(spark, tmp_path):
    create_key_value_df(spark, (1, 1)).write.parquet(str(tmp_path / "export"))
    table = Table(spark, tmp_path / "table", KEY_VALUE_SCHEMA).adopt(
        tmp_path / "export"
    )
    table.append(create_key_value_df(spark, (2, 2)))
    assert collect_stream(table, tmp_path / "early") == [(1, 1), (2, 2)]

    table.append(create_key_value_df(spark, (3, 3)))
    table.compact("key")
    table.append(create_key_value_df(spark, (4, 4)))
    assert collect_stream(table, tmp_path / "early") == [(3, 3), (4, 4)]
    vacuumed_table = copy_live_batches(table, tmp_path / "expired")
    assert collect_stream(table, tmp_path / "late") == collect_sorted_tuples(
        table.read()
    )
    assert collect_stream(vacuumed_table, tmp_path / "later") == collect_sorted_tuples(
        table.read()
    )

    table.replace(create_key_value_df(spark, (5, 5)))
    with pytest.raises(BrokenStreamError):
        collect_stream(table, tmp_path / "early")


def test_stream_fails_when_unread_appends_have_expired(spark, tmp_path):
    table = Table(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    assert (
        collect_stream(table, tmp_path / "prompt")
        == collect_stream(table, tmp_path / "slow")
        == []
    )
    table.append(create_key_value_df(spark, (1, 1)))
    assert collect_stream(table, tmp_path / "prompt") == [(1, 1)]
    table.compact("key")
    table.append(create_key_value_df(spark, (2, 2)))
    shutil.rmtree(tmp_path / "table" / "00000001-append")
    assert collect_stream(table, tmp_path / "prompt") == [(2, 2)]
    with pytest.raises(BrokenStreamError):
        collect_stream(table, tmp_path / "slow")


def test_small_appends_are_compacted_without_rewriting_base_batch(spark, tmp_path):
    table = Table(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    replica = KeyedTable(spark, tmp_path / "copy", KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_key_value_df(spark, (0, 0)))
    streamed_rows = []
    for key in range(1, 76):
        table.append(create_key_value_df(spark, (key, 0)), f"delivery.{key}")
        assert len(get_live_batch_names(table)) <= 16
        if key in (5, 75):
            streamed_rows += collect_stream(table, tmp_path / "checkpoint")
            replica.follow(table, lambda df: df, lambda df: df)
    assert get_live_batch_names(table)[:3] == [
        "00000001-replace",
        "00000065-fold-00000002",
        "00000073-fold-00000066",
    ]
    assert table.append(create_key_value_df(spark, (3, 0)), "delivery.3") == 0
    expected = [(key, 0) for key in range(76)]
    vacuumed_table = copy_live_batches(table, tmp_path / "rest")
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(vacuumed_table.read())
        == streamed_rows
        == expected
    )
    assert collect_stream(vacuumed_table, tmp_path / "new") == expected
    assert collect_sorted_tuples(replica.read_appended()) == expected[6:]


def test_small_batch_compaction_is_atomic_and_skips_large_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_BYTES", 10_000)
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.append(spark.range(5000).selectExpr("id AS key", "id AS value"))
    for key in range(8):
        table.append(create_key_value_df(spark, (key, -1)))
    original_rows = collect_sorted_tuples(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "rename", Mock(side_effect=OSError("power cut")))
        table.append(create_key_value_df(spark, (-1, -1)))
    assert collect_sorted_tuples(table.read()) == original_rows

    table.append(create_key_value_df(spark, (-1, -1)))
    assert collect_sorted_tuples(table.read()) == [(-1, -1), *original_rows]
    assert get_live_batch_names(table) == [
        "00000001-append",
        "00000009-fold-00000002",
        "00000010-append",
    ]


def test_upsert_replaces_all_rows_for_key_and_triggers_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_batches=2)
    table.upsert(create_key_value_df(spark, (1, 10), (1, 11), (2, 20)))
    table.upsert(create_key_value_df(spark, (1, 12), (3, 30), (3, 31)))
    assert collect_sorted_tuples(
        table.read(matching=create_key_value_df(spark, (1, 0), (1, 0)))
    ) == [(1, 12)]

    table.upsert(create_key_value_df(spark, (2, 21)))
    assert collect_sorted_tuples(table.read()) == [(1, 12), (2, 21), (3, 30), (3, 31)]
    assert [batch.kind for batch in table.batches()] == ["append"] * 3 + ["compact"]


def test_follow_processes_each_append_once_and_rebuilds_after_overwrite(
    spark, tmp_path
):
    source = Table(spark, tmp_path / "source", KEY_VALUE_SCHEMA)
    totals = KeyedTable(spark, tmp_path / "totals", KEY_VALUE_SCHEMA, ["key"])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    def refresh_totals():
        totals.follow(
            source,
            sum_by_key,
            lambda appended_df: sum_by_key(totals.with_current(appended_df)),
        )
        return collect_sorted_tuples(totals.read())

    source.append(create_key_value_df(spark, (1, 1), (2, 2)))
    assert refresh_totals() == [(1, 1), (2, 2)]
    source.append(create_key_value_df(spark, (1, 10)))
    source.compact("key")
    source.append(create_key_value_df(spark, (1, 100)))
    assert (
        refresh_totals()
        == refresh_totals()
        == collect_sorted_tuples(sum_by_key(source.read()))
        == [(1, 111), (2, 2)]
    )
    assert [batch.kind for batch in totals.batches()] == ["replace", "append"]
    source.replace(create_key_value_df(spark, (3, 3)))
    assert refresh_totals() == [(3, 3)]


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope(spark):
        [file_uri] = materialize(create_key_value_df(spark, (1, 1))).inputFiles()
        scratch_file = Path(file_uri.removeprefix("file:"))
        assert scratch_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scratch_file.is_relative_to(checkpoint_dir.removeprefix("file:"))
        and not scratch_file.exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    table = Table(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    table.append(create_key_value_df(spark, (1, 1)))
    with configured(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.append(create_key_value_df(spark, (2, 2)))
    assert [path.split(".")[-2] for path in sorted(table.read().inputFiles())] == [
        "zstd",
        "snappy",
    ]
