"""Tests for table write modes and their guarantees on failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_rows, collect_values
from tillhouse.storage import SchemaConflict, Table
from tillhouse.storage import table as table_module
from tillhouse.storage.files import Folder
from tillhouse.storage.incremental import fold, aggregate_changes, get_id_watermark

ID_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def table(lake) -> Table:
    return lake.gold("things")


def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(spark, table):
    table.upsert(frame(spark, ID_VALUE_SCHEMA, (1, "a"), (2, "b")), ["id"])
    assert table.upsert(frame(spark, ID_VALUE_SCHEMA, (2, None), (3, "c")), ["id"]) == 2
    assert collect_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_rows(table.changes(since=1)) == [(2, None), (3, "c")]
    assert collect_rows(table.read(version=1)) == [(1, "a"), (2, "b")]


def test_staged_write_is_invisible_until_published_and_fails_on_conflict(spark, table):
    table.append(frame(spark, ID_VALUE_SCHEMA, (1, "a")))
    first, second = (
        table.stage_new(frame(spark, ID_VALUE_SCHEMA, (1, "x"), (2, value)), ["id"])
        for value in "bc"
    )
    assert collect_rows(table.read()) == [(1, "a")]
    assert first.publish() == 1
    with pytest.raises(FileExistsError):
        second.publish()
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


def test_upsert_rejects_entire_batch_with_null_key(spark, table):
    table.upsert(frame(spark, ID_VALUE_SCHEMA, (1, "a")), ["id"])
    with pytest.raises(ValueError, match="null in the key"):
        table.upsert(frame(spark, ID_VALUE_SCHEMA, (1, "b"), (None, "c")), ["id"])
    assert collect_rows(table.read()) == [(1, "a")]


def test_failed_write_leaves_previous_version_readable(spark, table):
    table.upsert(frame(spark, ID_VALUE_SCHEMA, (1, "a")), ["id"])
    failing_df = spark.range(8).withColumn(
        "value", F.when(F.col("id") < 7, "b").otherwise(F.raise_error("power cut"))
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df, ["id"], {"source": 5})
    assert (collect_rows(table.read()), table.progress("source")) == ([(1, "a")], 0)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_insert_new_adds_only_unseen_keys(spark, table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(table_module, "BROADCAST_BYTES", broadcast_bytes)
    table.insert_new(
        frame(spark, ID_VALUE_SCHEMA, (1, "a"), (5, "b"), (None, "c")),
        ["value"],
        span="id",
    )
    overlapping_batch = frame(spark, ID_VALUE_SCHEMA, (5, "b"), (None, "c"), (6, "d"))
    assert [
        table.insert_new(overlapping_batch, ["value"], span="id") for _ in range(2)
    ] == [1, 0]
    assert (collect_values(table.read(), "value"), table.version()) == (
        ["a", "b", "c", "d"],
        2,
    )


def test_replace_with_empty_dataframe_clears_rows_and_preserves_schema(spark, table):
    table.replace(frame(spark, ID_VALUE_SCHEMA, (1, "a")))
    table.replace(frame(spark, ID_VALUE_SCHEMA))
    assert (table.read().columns, table.read().count()) == (["id", "value"], 0)


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, table):
    table.append(frame(spark, "id bigint", (1,)))
    table.append(frame(spark, ID_VALUE_SCHEMA, (2, "b")))
    with pytest.raises(
        SchemaConflict, match="Column id is stored as bigint but arrives as string"
    ):
        table.append(frame(spark, "id string", ("3",)))
    assert collect_rows(table.read()) == [(1, None), (2, "b")]


def test_create_does_not_overwrite_existing_table_or_unrelated_files(
    spark, table, tmp_path
):
    table.append(frame(spark, ID_VALUE_SCHEMA, (1, "a")))
    table.create(ID_VALUE_SCHEMA)
    assert table.read().count() == 1

    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).create(ID_VALUE_SCHEMA)


def test_read_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError, match="gold/things"):
        table.read()


def test_rejects_path_traversal_in_table_name(lake):
    with pytest.raises(ValueError, match="no table name"):
        lake.gold("../elsewhere")


def test_second_writer_cannot_overwrite_commit_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_upsert_rewrites_only_matching_files_and_reads_need_no_join(spark, tmp_path):
    table = Table(spark, str(tmp_path / "with space"))
    table.append(spark.range(40, numPartitions=4).withColumn("value", F.lit("a")))
    initial_files = set(table.read().inputFiles())
    for key, unchanged_count in ((5, 3), (6, 3), (25, 2)):
        table.upsert(frame(spark, ID_VALUE_SCHEMA, (key, "b")), ["id"])
        assert len(initial_files & set(table.read().inputFiles())) == unchanged_count

    assert collect_rows(table.read()) == [
        (key, "b" if key in (5, 6, 25) else "a") for key in range(40)
    ]
    assert "Join" not in table.read()._jdf.queryExecution().optimizedPlan().toString()
    unused = [Path(path) for path in table.unused_paths(table.version())]
    active_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not any(map(file.is_relative_to, unused))
    ]
    assert {file.name for file in active_files} == {
        Path(file).name for file in table.read().inputFiles()
    }


def test_delete_is_idempotent(spark, table):
    table.append(frame(spark, ID_VALUE_SCHEMA, (1, "a"), (2, "b"), (None, "c")))
    for _ in range(2):
        table.delete(frame(spark, "id bigint", (2,), (3,), (None,)), ["id"])
    assert (collect_rows(table.read()), table.version()) == ([(None, "c"), (1, "a")], 2)


def test_compaction_preserves_rows_and_history_and_leaves_old_folders_unused(
    spark, table
):
    table.append(frame(spark, ID_VALUE_SCHEMA, (1, "a"), (2, "b")))
    table.upsert(frame(spark, ID_VALUE_SCHEMA, (2, "c")), ["id"])
    table.compact()
    assert collect_rows(table.read()) == [(1, "a"), (2, "c")]
    assert collect_rows(table.changes(since=1)) == [(2, "c")]
    assert [len(table.unused_paths(oldest_version)) for oldest_version in (1, 3)] == [
        0,
        3,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_merging_one_key_writes_one_row_for_each_join_strategy(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(table_module, "BROADCAST_BYTES", broadcast_bytes)
    table.append(spark.range(50_000))
    assert fold(table, spark.range(7, 8), ["id"], lambda df: df.distinct()) == 1
    assert (collect_values(table.changes(since=1), "id"), table.read().count()) == (
        [7],
        50_000,
    )


def test_aggregate_changes_counts_each_row_once(spark, lake):
    def sum_units(df):
        return df.groupBy("id").agg(F.sum("units").alias("units"))

    source = lake.state("rows")
    summary = lake.state("totals")
    for batch in ([(1, 2), (2, 5)], [(1, 3)], []):
        source.append(frame(spark, "id bigint, units bigint", *batch))
        aggregate_changes(summary, source, ["id"], sum_units, sum_units)
    assert collect_rows(summary.read()) == [(1, 5), (2, 5)]


def test_id_watermark_includes_rows_appended_by_other_writers(spark, table):
    table.create(ID_VALUE_SCHEMA)
    assert get_id_watermark(table, "id").highest_id == 0
    table.append(frame(spark, ID_VALUE_SCHEMA, (9, "a")))
    table.append(
        frame(spark, ID_VALUE_SCHEMA, (4, "b")), get_id_watermark(table, "id")._asdict()
    )
    assert get_id_watermark(table, "id").highest_id == 9
    table.append(frame(spark, ID_VALUE_SCHEMA, (12, "c")))
    assert get_id_watermark(table, "id").highest_id == 12
