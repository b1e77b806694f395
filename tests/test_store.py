"""Tests for StoredTable: atomic writes, upserts and idempotent appends."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, nullifzero, raise_error

from panelytics.sources import store
from panelytics.sources.files import HadoopPath
from panelytics.sources.store import StoredTable
from tests.comparing import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, x int")


def test_read_before_first_write_raises_file_not_found(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_existing_reader_snapshot(table, rows):
    snapshot_df = table.replace(rows(("a", 1))).read()
    table.replace(rows(("b", 2)))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(table.read(), [("b", 2)])


def test_superseded_folders_exclude_active_in_progress_and_unrelated_folders(
    table, rows
):
    (replaced,) = table.replace(rows(("a", 1))).last_commit().folders
    table.replace(rows(("b", 2))).upsert(rows(("c", 3)))
    orphaned = "v00000002-0123abcd"
    in_progress = "v00000004-0123abcd"
    for name in (orphaned, in_progress, "various notes"):
        Path(table.path, name).mkdir()
    assert table.superseded_folders() == [
        f"{table.path}/{name}" for name in (replaced, orphaned)
    ]


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.upsert, StoredTable.sync]
)
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.replace(rows(("a", 1)))
    fails_on_zero = coalesce(nullifzero("x"), raise_error("stop"))
    failing_df = rows(("a", 2), ("b", 0)).withColumn("x", fails_on_zero)
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        write(table, failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(write(table, rows(("a", 3))).read(), [("a", 3)])


def test_read_returns_latest_upsert_before_and_after_compaction(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 3)
    expected = {}
    for step in range(7):
        changes = {"shared": step, f"own {step}": None}
        expected |= changes
        table.upsert(rows(*changes.items()))
        assert_rows_equal(StoredTable(spark, table.path).read(), expected.items())
        assert len(table.last_commit().upserts) <= 3


def test_sync_writes_only_changed_rows_and_deletes_within_scope(spark, table, rows):
    table.replace(rows(("same", None), ("changed", 1), ("gone", 1), ("outside", 1)))
    scope = rows(("same", 0), ("changed", 0), ("gone", 0), ("new", 0)).select("key")
    table.sync(rows(("same", None), ("changed", None), ("new", 5)), scope)
    assert_rows_equal(
        table.read(), [("same", None), ("changed", None), ("new", 5), ("outside", 1)]
    )
    written_df = spark.read.parquet(f"{table.path}/{table.last_commit().upserts[-1]}")
    assert sorted(row.key for row in written_df.collect()) == ["changed", "gone", "new"]


def test_single_key_upsert_reads_and_compacts_only_affected_bucket(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    expected = {f"key {i}": i for i in range(200)}
    table = StoredTable(spark, str(tmp_path), ["key"], ["key"]).replace(
        rows(*expected.items())
    )
    initial_folders = set(table.last_commit().folders)
    for step in range(3):
        table.upsert(rows(("key 7", step)))
        actual = table.read(within=table.last_written().select("key"))
        assert_rows_equal(actual, [("key 7", step)])
        assert len({Path(file).parent.name for file in actual.inputFiles()}) == 1
    assert (
        len(initial_folders - set(table.last_commit().folders))
        == 1
        < len(initial_folders)
    )
    assert table.upsert(rows()).last_written().isEmpty()
    assert_rows_equal(
        StoredTable(spark, table.path).compact().read(),
        (expected | {"key 7": 2}).items(),
    )


def test_append_uses_tiered_compaction_and_skips_empty_batches(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_TIER", 2)
    log_table = StoredTable(spark, str(tmp_path))
    for batch_id in range(7):
        log_table.append(rows(("a", batch_id)), batch_id)
    last_commit = log_table.last_commit()
    assert [last_commit.tiers.get(folder, 0) for folder in last_commit.folders] == [
        2,
        1,
        0,
    ]
    assert log_table.append(rows(), 7).last_commit() == last_commit
    assert_rows_equal(log_table.read(), [("a", batch_id) for batch_id in range(7)])


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    log_table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 4, 0, 4):
        log_table.append(rows(("a", batch_id)), batch_id)
    assert len(log_table.compact().last_commit().folders) == 1
    log_table.append(rows(("a", 4)), 4)
    assert_rows_equal(log_table.read(), [("a", 0), ("a", 4)])
    assert log_table.batches() == [0, 4]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "one\ntwo",
        "one\r\ntwo",
        "back\\slash",
        "NA",
        "#é",
    ]
    rows = [(text, 0.1 + i / 3, "x/y") for i, text in enumerate(texts)] + [
        ("none", None, "z")
    ]
    df = spark.createDataFrame(rows, "key string, x double, part string")
    assert_rows_equal(
        table.replace(df, partition_by=["part"], file_format="csv").read(), rows, 0, 0
    )


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    assert table.replace(rows(), partition_by=["key"]).read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path / "commit.json"))
    commit_path.create_text("first")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "first"
