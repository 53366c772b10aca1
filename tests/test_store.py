import shutil

import pytest

from docledger.schemas import DELIVERIES, Table
from docledger.session import materialize_to_scratch
from docledger.sources.files import qualify_path
from docledger.sources.store import UPSERT, Store
from tests.support import make_df, collect_rows

ITEMS = Table("items", {"id": "bigint", "name": "string"}, key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS, rows)


def read_reopened_store(store):
    return collect_rows(Store(store.spark, store.location).read(ITEMS))


def test_new_store_has_empty_tables(store):
    assert store.read(DELIVERIES).columns == DELIVERIES.columns
    assert (read_reopened_store(store), store.last_id(ITEMS)) == ([], 0)


def test_read_returns_latest_upsert_before_and_after_compaction(store, items):
    snapshot_df = store.append(ITEMS, items((1, "a"), (2, "b")))
    store.upsert(ITEMS, items((1, "x"), (2, "y")))
    store.append(ITEMS, items((7, "c")))
    store.append(ITEMS, items())
    store.upsert(ITEMS, items((2, "z"), (9, "d")))
    expected = [(1, "x"), (2, "z"), (7, "c"), (9, "d")]
    assert (read_reopened_store(store), store.last_id(ITEMS)) == (expected, 9)
    store.compact(ITEMS)
    assert (read_reopened_store(store), store.last_id(ITEMS)) == (expected, 9)
    assert collect_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_upsert_writes_only_incoming_rows(store, items):
    for version in range(6):
        with store.transaction(f"change {version}"):
            store.upsert(ITEMS, items((0, f"version {version}"), (version + 1, "new")))
        assert store.written(ITEMS, f"change {version}", UPSERT)[1] == 2
    assert read_reopened_store(store) == [
        (0, "version 5"),
        *((n, "new") for n in range(1, 7)),
    ]


def test_deleted_row_id_is_not_reused(store, items):
    store.append(ITEMS, items((1, "a"), (2, "b")))
    store.replace(ITEMS, items((1, "a")))
    assert Store(store.spark, store.location).last_id(ITEMS) == 2


def test_uncommitted_changes_are_visible_only_to_writer(store, items):
    with store.transaction("load"):
        store.append(ITEMS, items((1, "a")))
        assert (collect_rows(store.read(ITEMS)), read_reopened_store(store)) == (
            [(1, "a")],
            [],
        )
    assert read_reopened_store(store) == [(1, "a")]
    with pytest.raises(ValueError, match="committed already"), store.transaction(
        "load"
    ):
        pass


def test_failed_transaction_rolls_back(store, items):
    with pytest.raises(InterruptedError), store.transaction("load"):
        store.append(ITEMS, items((1, "a")))
        raise InterruptedError
    assert (collect_rows(store.read(ITEMS)), store.has_committed("load")) == ([], False)


def test_stale_writer_is_rejected_until_refreshed(store, items):
    stale_store = Store(store.spark, store.location)
    store.append(ITEMS, items((1, "a")))
    with pytest.raises(FileExistsError):
        stale_store.append(ITEMS, items((1, "b")))
    stale_store.refresh()
    stale_store.append(ITEMS, items((2, "b")))
    assert read_reopened_store(store) == [(1, "a"), (2, "b")]


def test_copied_folder_is_an_independent_store(store, items, tmp_path):
    store.append(ITEMS, items((1, "a")))
    copied_store = Store(
        store.spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    )
    assert collect_rows(copied_store.read(ITEMS)) == [(1, "a")]
    assert all("/copy/" in path for path in copied_store.read(ITEMS).inputFiles())


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    checkpoint_uri = qualify_path(spark, checkpoint_dir)
    paths = materialize_to_scratch(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        qualify_path(spark, path).startswith(checkpoint_uri) for path in paths
    )
