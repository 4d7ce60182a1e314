import pytest

from inktrail.schemas import ENVELOPES, SYNCED_TABLES, Table
from inktrail.session import new_scratch_path
from inktrail.sources.inputs import bootstrap_store, read_table
from inktrail.sources.store import ConcurrentWriteError
from tests.builders import make_df, collect_sorted, write_parquet_file

NOTES = Table(
    "notes", {"key": "string", "value": "int"}, key=("key",), part="value div 10"
)


def stage(txn, *rows):
    txn.merge(NOTES, make_df(txn.store.spark, NOTES.ddl, rows).coalesce(1))
    return txn


def test_missing_directory_reads_as_empty_tables_with_schema(store):
    for table in SYNCED_TABLES:
        assert dict(store.read(table).dtypes) == table.types
        assert store.read(table).isEmpty()


def test_writes_are_isolated_until_commit(store):
    old_snapshot = stage(store.begin(), ("a", 1), (None, 2), ("b", None)).commit()
    txn = stage(store.begin(), ("a", 3), (None, 4))
    old_rows = [(None, 2), ("a", 1), ("b", None)]
    new_rows = [(None, 4), ("a", 3), ("b", None)]
    assert (collect_sorted(store.read(NOTES)), collect_sorted(txn.read(NOTES))) == (
        old_rows,
        new_rows,
    )
    txn.commit()
    assert (
        collect_sorted(old_snapshot.read(NOTES)),
        collect_sorted(store.read(NOTES)),
    ) == (old_rows, new_rows)


def test_merge_deletes_affected_rows_or_moves_them_across_partitions(spark, store):
    txn = stage(store.begin(), ("moves", 1), ("goes", 11), ("stays", 12))
    moved_df = make_df(spark, NOTES.ddl, [("moves", 21)])
    txn.merge(NOTES, moved_df, moved_df.union(txn.read(NOTES).where("key != 'stays'")))
    assert collect_sorted(txn.commit().read(NOTES)) == [("moves", 21), ("stays", 12)]
    assert store.snapshot().folders(NOTES).keys() == {"1", "2"}


def test_commit_fails_after_concurrent_write(store):
    stale_txn = stage(store.begin(), ("a", 1))
    stage(store.begin(), ("a", 2)).commit()
    with pytest.raises(ConcurrentWriteError):
        stale_txn.commit()
    assert collect_sorted(store.read(NOTES)) == [("a", 2)]


def test_unchanged_partitions_are_not_rewritten(store):
    before = (
        stage(store.begin(), ("a", 1), ("b", 11), ("c", 12)).commit().folders(NOTES)
    )
    after = stage(store.begin(), ("b", 13), ("d", 21)).commit().folders(NOTES)
    assert after["0"] == before["0"] and after["1"] != before["1"] and len(after) == 3
    assert collect_sorted(store.read(NOTES)) == [
        ("a", 1),
        ("b", 13),
        ("c", 12),
        ("d", 21),
    ]


def test_bootstraps_store_from_existing_files_only_once(spark, store, tmp_path):
    for table in SYNCED_TABLES:
        write_parquet_file(
            tmp_path / "old tables" / f"{table.name}.parquet", table, [{"id": 7}]
        )
    bootstrap_store(store, tmp_path / "old tables")
    assert collect_sorted(read_table(spark, store.root, ENVELOPES), "id") == [(7,)]
    with pytest.raises(FileExistsError):
        bootstrap_store(store, tmp_path / "old tables")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
