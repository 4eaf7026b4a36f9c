"""Tests that table writes are atomic and never delete data created by another run or by the caller."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    create_df,
    reopen_warehouse,
    stopping_after,
    read_sort_keys_by_file,
    write_parquet_file,
)
from tillhouse.operators import compaction
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys, replace_where, upsert
from tillhouse.schemas import ID, TEXT, TableSpec, schema
from tillhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillhouse.sources.table import ConcurrentWriteError, TableNotFoundError
from tillhouse.sources.warehouse import Warehouse

NOTES_SPEC = TableSpec("notes", schema(key=ID, note=TEXT), sort_key=("key",))
INITIAL_ROWS = [(1, "old"), (2, "old")]


@pytest.fixture
def notes(spark):
    return lambda rows: create_df(spark, NOTES_SPEC.schema, rows)


@pytest.fixture
def table(warehouse, notes):
    warehouse.publish(NOTES_SPEC, notes(INITIAL_ROWS))
    return warehouse.table(NOTES_SPEC)


def list_data_folders(table):
    return list(Path(table.root, "data").iterdir())


def test_reading_unpublished_table_raises_not_found(warehouse):
    with pytest.raises(TableNotFoundError, match="notes"):
        warehouse.read(NOTES_SPEC)
    assert_rows_equal(warehouse.table(NOTES_SPEC).read_or_empty(), [])


def test_readers_have_snapshot_isolation_during_replace(table, notes):
    snapshot_df = table.read()
    table.replace(
        notes([(3, "new")]),
        audit=lambda staged_df: assert_rows_equal(table.read(), INITIAL_ROWS),
    )
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert_rows_equal(table.read(), [(3, "new")])


def test_failed_write_leaves_no_partial_data(spark, warehouse, notes):
    unsorted_table = warehouse.table(TableSpec("unsorted", NOTES_SPEC.schema))
    unsorted_table.replace(notes(INITIAL_ROWS))
    failing_col = when(col("id") < 999, "torn").otherwise(
        raise_error("the source broke off")
    )
    with pytest.raises(PySparkException, match="broke off"):
        unsorted_table.replace(
            spark.range(1_000).select(col("id").alias("key"), failing_col.alias("note"))
        )
    assert_rows_equal(unsorted_table.read(), INITIAL_ROWS)

    unsorted_table.append(notes([(3, "new")]))
    assert_rows_equal(unsorted_table.read(), [*INITIAL_ROWS, (3, "new")])
    assert len(list_data_folders(unsorted_table)) == 2


def test_run_deletes_its_own_superseded_versions(table, notes):
    for note in "abc":
        table.replace(notes([(1, note)]))
    assert len(list_data_folders(table)) == 2
    assert table.retired() == []


def test_superseded_versions_from_other_runs_are_listed_but_not_deleted(
    warehouse, table, notes
):
    (first_version_dir,) = list_data_folders(table)
    for note in "ab":
        reopen_warehouse(warehouse).publish(NOTES_SPEC, notes([(1, note)]))
    assert warehouse.retired() == [first_version_dir.as_uri()]
    assert first_version_dir.exists()


def test_concurrent_write_conflict_rejects_later_commit(warehouse, table, notes):
    with pytest.raises(ConcurrentWriteError):
        table.replace(
            notes([(1, "slow")]),
            audit=lambda _: reopen_warehouse(warehouse).publish(
                NOTES_SPEC, notes([(1, "fast")])
            ),
        )
    assert_rows_equal(table.read(), [(1, "fast")])


def test_warehouse_can_be_copied_to_path_with_special_characters(
    spark, tmp_path, warehouse, table, notes
):
    copied_table = Warehouse(
        spark, shutil.copytree(warehouse.root, str(tmp_path / "año 100%"))
    ).table(NOTES_SPEC)
    upsert(copied_table, "key", notes([(2, "new")]))
    assert_rows_equal(copied_table.read(), [(1, "old"), (2, "new")])
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_files_are_sorted_non_overlapping_and_split_hot_key(
    warehouse, notes, as_if_large
):
    warehouse.publish(
        NOTES_SPEC,
        notes([(500 if n % 3 == 0 else n * 7 % 1_000, str(n)) for n in range(3_000)]),
    )
    keys_by_file = sorted(
        read_sort_keys_by_file(warehouse.table(NOTES_SPEC)),
        key=lambda keys: (keys[0], keys[-1]),
    )
    all_keys = [key for keys in keys_by_file for key in keys]
    assert all_keys == sorted(all_keys)
    assert max(map(len, keys_by_file)) < 3_000 / 5


def test_replace_keys_updates_inserts_and_deletes(warehouse, notes, any_size):
    table = warehouse.table(NOTES_SPEC)
    table.replace(
        notes(
            [
                (None, "kept"),
                (1, "kept"),
                (2, "old"),
                (2, "old"),
                (3, "kept"),
                (4, "old"),
                (9, "kept"),
            ]
        )
    )
    keys = KeySet(notes([(2, ""), (4, ""), (5, "")]), "key")
    for _ in range(2):
        replace_keys(table, keys, notes([(2, "new"), (5, "new")]))
        assert_rows_equal(
            table.read(),
            [
                (None, "kept"),
                (1, "kept"),
                (2, "new"),
                (3, "kept"),
                (5, "new"),
                (9, "kept"),
            ],
        )


def test_upsert_rewrites_only_affected_file(warehouse, notes, as_if_large):
    table = warehouse.table(NOTES_SPEC)
    table.replace(notes([(key, "old") for key in range(800)]))
    files_before = list_data_files(table)
    upsert(table, "key", notes([(799, "new")]))
    assert (
        len(files_before) == 8
        and len(set(files_before) - set(list_data_files(table))) == 1
    )
    assert_rows_equal(
        table.read(), [*((key, "old") for key in range(799)), (799, "new")]
    )


def test_compaction_merges_small_files_and_skips_large_files(
    warehouse, notes, monkeypatch
):
    table = warehouse.table(NOTES_SPEC)
    bulk_rows = [(key, f"note {key}") for key in range(5_000)]
    table.replace(notes(bulk_rows))
    (large_file,) = list_data_files(table)
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", large_file.stat().st_size)
    monkeypatch.setattr(compaction, "MAX_SMALL_FILES", 2)
    for rows, expected_file_count in [(INITIAL_ROWS, 2), ([], 3), (INITIAL_ROWS, 2)]:
        table.append(notes(rows))
        compaction.compact_small_files(table)
        assert len(
            list_data_files(table)
        ) == expected_file_count and large_file in list_data_files(table)
    assert_rows_equal(table.read(), bulk_rows + INITIAL_ROWS + INITIAL_ROWS)


def test_replace_where_keeps_rows_with_null_predicate(table, notes):
    table.append(notes([(None, "kept")]))
    replace_where(table, col("key") > 1, notes([(7, "new")]))
    assert_rows_equal(table.read(), [(None, "kept"), (1, "old"), (7, "new")])


def test_crash_before_commit_leaves_table_unchanged(warehouse, table, notes):
    with stopping_after(0), pytest.raises(SimulatedCrash):
        upsert(table, "key", notes([(2, "new")]))
    assert_rows_equal(reopen_warehouse(warehouse).read(NOTES_SPEC), INITIAL_ROWS)


@pytest.mark.parametrize("adopted", ["given", "given/part.parquet"])
def test_adopted_external_files_are_never_modified(tmp_path, warehouse, notes, adopted):
    file = tmp_path / "given" / "part.parquet"
    write_parquet_file(file, NOTES_SPEC.schema, INITIAL_ROWS)
    original_bytes = file.read_bytes()
    table = warehouse.table(NOTES_SPEC)
    table.adopt(str(tmp_path / adopted))
    for note in "abc":
        upsert(table, "key", notes([(2, note)]))
    assert_rows_equal(table.read(), [(1, "old"), (2, "c")])
    assert list(file.parent.iterdir()) == [file] and file.read_bytes() == original_bytes


def test_partitioned_table_reads_partition_directories_and_rejects_append(
    warehouse, notes
):
    table = warehouse.table(TableSpec("divided", NOTES_SPEC.schema, partition_by="key"))
    table.replace(notes([*INITIAL_ROWS, (None, "old")]))
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (None, "old")])
    assert {file.parent.name for file in list_data_files(table)} >= {"key=1", "key=2"}
    with pytest.raises(ValueError, match="as a whole"):
        table.append(notes(INITIAL_ROWS))


def test_scratch_scope_deletes_all_but_retained_data(spark, notes):
    with scratch_scope(spark) as retain:
        temp_df = materialize(notes(INITIAL_ROWS))
        retained_df = retain(temp_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )
    assert_rows_equal(retained_df, INITIAL_ROWS)


def test_scratch_path_is_under_shared_checkpoint_dir(spark, tmp_path):
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        assert new_scratch_path(spark).startswith(f"file://{tmp_path}/")


def test_scratch_path_does_not_change_local_checkpoint_dir(spark):
    new_scratch_path(spark)
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    context = spark.sparkContext
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(context, "getCheckpointDir", return_value=None),
        patch.object(context, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        new_scratch_path(spark)
