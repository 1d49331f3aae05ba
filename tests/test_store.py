"""Tests that transaction store writes are atomic, idempotent and limited to affected partitions."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from riskloom.errors import ConstraintViolationError
from riskloom.jobs.store import (
    create_store,
    load_deliveries,
    merge_labels,
    purge_expired,
)
from riskloom.operators.privacy import Tokenizer
from riskloom.sources import store as stores
from riskloom.sources.data_folder import read_events, read_table
from riskloom.sources.files import Folder
from riskloom.sources.store import open_store
from tests.brute_force import compute_token
from tests.rows import (
    NOON,
    ONE_MICROSECOND,
    add_file,
    noon_plus,
    make_raw_transaction,
    collect_dicts,
    event,
    make_df,
    collect_sorted_tuples,
    update,
)

# Dummy secret used only in these tests.
SECRET = "store-test-secret"

EVENTS = [
    event("old", event_time=noon_plus(days=-2), label=1),
    event("recent", event_time=noon_plus(days=-1), label=None),
    event("today"),
]


@pytest.fixture
def path(tmp_path) -> Path:
    return tmp_path / "transaction_events.parquet"


@pytest.fixture
def store(spark, path):
    return create_store(make_df(spark, "transaction_events", EVENTS), str(path))


def load(spark, path: Path, rows: list[dict]) -> None:
    raw_df = make_df(spark, "raw_transactions", rows)
    load_deliveries(
        raw_df,
        open_store(spark, str(path)),
        Tokenizer(SECRET),
        path.parent,
        noon_plus(days=5),
    )


def read_store_rows(spark, path: Path) -> list[dict]:
    """Read the store as a table in a data folder, the same way the named queries do."""
    return collect_dicts(
        read_table(spark, str(path.parent), "transaction_events"), "transaction_id"
    )


def list_data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


def test_load_upserts_and_is_idempotent(spark, store, path):
    rows = [
        make_raw_transaction(9, "a.csv", transaction_id="old", amount="1"),
        make_raw_transaction(
            2, "b.csv", transaction_id=" old", amount="2.675", is_fraud=""
        ),
        make_raw_transaction(3, "b.csv", transaction_id="old", amount="0.004"),
        make_raw_transaction(4, "b.csv", transaction_id="new"),
        make_raw_transaction(5, "b.csv", transaction_id="new", country="XX"),
    ]
    files_before = list_data_files(path)
    load(spark, path, rows)

    customer_token = compute_token("c1", SECRET)
    assert read_store_rows(spark, path) == [
        event("new", customer_token=customer_token, created_at=noon_plus(days=5)),
        event("old", customer_token=customer_token, amount=Decimal("2.68"), label=1),
        *EVENTS[1:],
    ]
    files_after = list_data_files(path)
    assert {file.parent.name for file in files_after - files_before} == {
        "event_date=2026-04-27"
    }
    quarantine_df = spark.read.parquet(f"{path.parent}/load_quarantine")
    assert collect_sorted_tuples(quarantine_df, "line_no", "reason") == [
        (3, "rounds_to_zero"),
        (5, "range"),
    ]
    assert "customer_id" not in quarantine_df.columns

    load(spark, path, rows)
    assert list_data_files(path) == files_after


def test_interrupted_load_leaves_store_unchanged(spark, store, path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail_write)
        load(spark, path, [make_raw_transaction()])
    assert read_store_rows(spark, path) == EVENTS
    load(spark, path, [make_raw_transaction()])
    assert len(read_store_rows(spark, path)) == 4


def test_load_is_not_committed_on_constraint_violation(spark, path):
    duplicates = [
        event("twice", event_time=noon_plus(hours=hour), velocity_1h=-1)
        for hour in (0, 1)
    ]
    create_store(make_df(spark, "transaction_events", duplicates), str(path))
    files_before = list_data_files(path)
    with pytest.raises(
        ConstraintViolationError, match="primary_key on transaction_id.*velocity_1h"
    ):
        load(spark, path, [make_raw_transaction()])
    assert (
        list_data_files(path) == files_before and len(read_store_rows(spark, path)) == 2
    )


def test_stale_writer_fails_after_concurrent_commit(spark, store, path):
    open_store(spark, str(path)).replace(["2026-04-25"], store.read([]))
    with pytest.raises(FileExistsError):
        store.replace(["2026-04-26"], store.read([]))
    assert read_store_rows(spark, path) == EVENTS[1:]


def test_replace_cannot_overwrite_unlisted_partition(spark, store):
    with pytest.raises(ValueError, match="2026-04-27"):
        store.replace([], make_df(spark, "transaction_events", [event("another")]))


def test_merge_labels_updates_only_labels(spark, store, path):
    updates = [
        update(2, "recent", 1),
        update(1, "recent", 0),
        update(3, "old", None, noon_plus(days=1)),
        update(4, "unknown", 1),
        update(5, "today", 0),
    ]
    files_before = list_data_files(path)
    merge_labels(make_df(spark, "label_updates", updates), store, path.parent)
    assert read_store_rows(spark, path) == [
        EVENTS[0],
        EVENTS[1] | {"label": 1},
        EVENTS[2],
    ]
    written_partitions = {
        file.parent.name for file in list_data_files(path) - files_before
    }
    assert written_partitions == {"event_date=2026-04-26", "verdicts"}
    assert collect_sorted_tuples(
        spark.read.parquet(f"{path.parent}/set_aside"), "update_id", "reason"
    ) == [
        (3, "not_a_verdict"),
        (4, "unknown_transaction"),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_merge_labels_is_order_independent_across_runs(spark, store, path, order):
    updates = [
        update(1, "recent", 1, noon_plus(days=5)),
        update(2, "recent", 0, noon_plus(days=1)),
    ]
    for label_update in updates[::order]:
        reopened_store = open_store(spark, str(path))
        merge_labels(
            make_df(spark, "label_updates", [label_update]), reopened_store, path.parent
        )
    assert read_store_rows(spark, path)[1]["label"] == 1


def test_load_rejects_plain_parquet_folder(spark, path):
    add_file(path.parent, "transaction_events", EVENTS)
    with pytest.raises(FileExistsError, match="not a store"):
        load(spark, path, [make_raw_transaction()])
    assert read_store_rows(spark, path) == EVENTS


def test_time_range_read_prunes_partitions(spark, store, path):
    recent_df = read_events(
        spark, str(path.parent), since=noon_plus(days=-1) + ONE_MICROSECOND
    )
    scanned_partitions = {Path(file).parent.name for file in recent_df.inputFiles()}
    assert scanned_partitions == {"event_date=2026-04-26", "event_date=2026-04-27"}
    assert collect_dicts(recent_df) == EVENTS[2:]


def test_append_compacts_partition_at_folder_limit(spark, store, path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTITION_FOLDERS", 2)
    for n in range(4):
        store.append(make_df(spark, "transaction_events", [event(f"t{n}")]))
        store.tidy(grace=0)
    assert (
        len(read_store_rows(spark, path)) == 7
        and len(list(path.glob("*/event_date=2026-04-27"))) == 1
    )


def test_purge_removes_expired_rows_from_disk(spark, path):
    expired = event("just expired", event_time=noon_plus(days=-1) - ONE_MICROSECOND)
    store = create_store(
        make_df(spark, "transaction_events", [*EVENTS, expired]), str(path)
    )
    for _ in range(2):
        assert purge_expired(store, NOON.replace(tzinfo=None), retention_days=1) == []
        on_disk_df = spark.read.parquet(*map(str, list_data_files(path)))
        assert (
            collect_dicts(on_disk_df, "transaction_id")
            == read_store_rows(spark, path)
            == EVENTS[1:]
        )


def test_purge_reports_folders_from_earlier_runs_without_deleting_them(
    spark, store, path
):
    [unreferenced_folder] = purge_expired(
        open_store(spark, str(path)), noon_plus(hours=11, days=-1), retention_days=1
    )
    assert unreferenced_folder.endswith("event_date=2026-04-25") and list_data_files(
        Path(unreferenced_folder)
    )
    assert read_store_rows(spark, path) == EVENTS[1:]


def test_purge_rerun_reports_expired_folders_until_deleted(spark, store, path):
    def purge() -> list[str]:
        return purge_expired(
            open_store(spark, str(path)), NOON + ONE_MICROSECOND, retention_days=1
        )

    store.append(
        make_df(
            spark,
            "transaction_events",
            [event("kept", event_time=noon_plus(hours=-23))],
        )
    )
    remaining_folders = purge()
    assert len(remaining_folders) == 2 and purge() == remaining_folders
    for folder in remaining_folders:
        shutil.rmtree(folder)
    assert purge() == [] and len(read_store_rows(spark, path)) == 2


@pytest.mark.parametrize("days", [0, -1])
def test_purge_requires_positive_retention(spark, path, days):
    with pytest.raises(ValueError):
        purge_expired(open_store(spark, str(path)), NOON, days)
