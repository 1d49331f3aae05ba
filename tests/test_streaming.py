"""Tests that streaming results are independent of batching, input order, restarts and replays."""

import json
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import DeliveryError
from riskloom.jobs import publishing
from riskloom.jobs.store import create_store
from riskloom.operators.labels import hot_transaction_ids
from riskloom.operators.messages import valid_messages
from riskloom.operators.privacy import Tokenizer
from riskloom.plans.catalog import load_reference_sql
from riskloom.plans.settings import SAMPLE
from riskloom.plans.topic import publish_transactions
from riskloom.schema import RECORD_FIELDS
from riskloom.sources.data_folder import read_table, stream_table
from riskloom.sources.registry import Registry
from riskloom.sources.store import open_store, read_current
from riskloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from riskloom.streaming import ingest, monitors, scoring, store_feed
from riskloom.streaming.sinks import StreamTarget
from tests import rows
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    NOON,
    add_file,
    noon_plus,
    make_raw_transaction,
    collect_dicts,
    make_record,
    make_df,
    make_message,
    collect_sorted_tuples,
)

MESSAGES = "transaction_messages"
STREAMED_TABLES = (
    MESSAGES,
    "model_decisions",
    "label_updates",
    "http_requests",
    "service_logs",
)


class StreamLauncher:
    """Starts the stream for each named query, reading streaming sources from ``input_dir``."""

    def __init__(self, spark, input_dir: Path, data_dir: str) -> None:
        self._stream = lambda table: stream_table(spark, str(input_dir), table)
        self._table = lambda table: read_table(spark, data_dir, table)
        self._registry = Registry(spark, data_dir)

    def stream_transaction_etl(self, target):
        return ingest.ingest_to_lake(self._stream(MESSAGES), target)

    def stream_consume_with_dead_letters(self, target):
        messages_df = self._stream(MESSAGES)
        stream = ingest.consume(messages_df, target)
        return stream.viewed(lambda _: ingest.message_outcomes(messages_df, target))

    def stream_dedup_transactions(self, target):
        return ingest.deduplicate(self._stream(MESSAGES), target)

    def stream_ingest_service_logs(self, target):
        return ingest.index_logs(self._stream("service_logs"), target)

    def stream_score_transactions(self, target):
        champion = self._registry.champion(SAMPLE.model_name)
        return scoring.score_stream(self._stream(MESSAGES), champion, target)

    def stream_score_across_promotions(self, target):
        return scoring.score_stream_with_promoted_model(
            self._stream(MESSAGES), self._registry, target
        )

    def stream_input_quality(self, target):
        return monitors.monitor_input_quality(self._stream(MESSAGES), target)

    def stream_hourly_drift(self, target):
        reference_df = self._table("transaction_events").filter(
            SAMPLE.in_reference("event_time")
        )
        return monitors.monitor_hourly_drift(
            self._stream(MESSAGES), reference_df, target
        )

    def stream_decision_rate(self, target):
        return monitors.monitor_decision_rate(self._stream("model_decisions"), target)

    def stream_latency_p95(self, target):
        return monitors.monitor_latency(self._stream("http_requests"), target)

    def stream_delayed_label_join(self, target, max_lateness=None):
        join_tables = ("model_decisions", "label_updates")
        history = tuple(map(self._table, join_tables))
        return monitors.monitor_outcomes(
            *map(self._stream, join_tables), history, target, max_lateness
        )


STREAM_NAMES = [name for name in vars(StreamLauncher) if name.startswith("stream_")]


def run_with_a_stop(spark, name: str, data_dir: str, folder: Path):
    """Process half the rows, simulate a crash between output and commit, then resume with the rest."""
    tables = {table: rows.read_table_rows(data_dir, table) for table in STREAMED_TABLES}
    for table_rows in tables.values():
        random.Random(6).shuffle(table_rows)
    start_stream = getattr(StreamLauncher(spark, folder / "inbox", data_dir), name)

    for table, table_rows in tables.items():
        add_file(folder / "inbox", table, table_rows[::2])
    start_stream(StreamTarget(f"{folder}/output", f"{folder}/complete")).wait()
    ignore_commits = shutil.ignore_patterns("commits")
    shutil.copytree(folder / "complete", folder / "stopped", ignore=ignore_commits)
    for table, table_rows in tables.items():
        add_file(folder / "inbox", table, table_rows[1::2])
    restarted = start_stream(StreamTarget(f"{folder}/output", f"{folder}/stopped"))
    return restarted.finish().toArrow(), [
        batch.batchId for batch in restarted.query.recentProgress
    ]


@pytest.fixture(scope="module")
def stopped_runs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_with_a_stop, spark, name, awkward_dir, tmp_path_factory.mktemp(name)
            )
            for name in STREAM_NAMES
        }


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_stream_matches_reference_after_batch_replay_and_late_rows(
    stopped_runs, awkward_dir, name
):
    result, batches_after_restart = stopped_runs[name].result()
    expected = run_sql(awkward_dir, load_reference_sql()[name])
    assert batches_after_restart == [0, 1]
    assert_same_rows(result.select(expected.column_names), expected)


def test_deduplication_keeps_earliest_record_across_batches(spark, tmp_path):
    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    batches = [
        [
            make_message(5, make_record(amount=5)),
            make_message(6, make_record(transaction_id="t2", amount=6)),
        ],
        [
            make_message(7, make_record(transaction_id="t2")),
            make_message(1, make_record(amount=1), partition=1),
        ],
    ]
    for batch in batches:
        add_file(tmp_path, MESSAGES, batch)
        deduplicated_df = ingest.deduplicate(
            stream_table(spark, str(tmp_path), MESSAGES), target
        ).finish()
    assert collect_sorted_tuples(deduplicated_df, "transaction_id", "amount") == [
        ("t1", 1),
        ("t2", 6),
    ]


def test_deduplicated_table_compacts_past_hours_and_days(spark, tmp_path):
    table = ingest.open_deduplicated_table(spark, str(tmp_path))
    record = valid_messages(
        make_df(spark, MESSAGES, [make_message(0, make_record())])
    ).toArrow()
    for minute in (1, 2, 61, 62, 1440, 1441, 1500, 2):
        ingest.upsert_and_compact_transactions(
            table,
            spark.createDataFrame(record).selectExpr(
                "* EXCEPT (transaction_id)",
                f"'t{minute}' AS transaction_id",
                f"{minute * 60_000}L AS first_read",
            ),
        )
    assert sorted(int(name) // 60_000 for name in table.partitions) == [0, 1440, 1500]
    assert table.read().count() == 7


def test_monitor_keeps_one_row_per_window_and_limits_file_count(spark, tmp_path):
    add_file(
        tmp_path,
        "model_decisions",
        [rows.decision("old", decided_at=noon_plus(days=-1))],
    )
    target = StreamTarget(
        f"{tmp_path}/output", f"{tmp_path}/checkpoint", every="0 seconds"
    )
    decisions_df = stream_table(spark, str(tmp_path), "model_decisions")
    query = monitors.monitor_decision_rate(decisions_df, target).query
    try:
        for n in range(5):
            query.processAllAvailable()
            add_file(tmp_path, "model_decisions", [rows.decision(f"r{n}")])
        query.processAllAvailable()
    finally:
        query.stop()
    table_path = tmp_path / "output/decision_rates"
    assert (
        collect_sorted_tuples(read_current(spark, str(table_path)), "decisions")
        == [(1,)] * 5 + [(5,)] * 5
    )
    assert (
        len(list(table_path.glob("*/day=2026-04-27")))
        == len(list(table_path.glob("versions/0*")))
        == 3
    )


def test_handler_rejections_and_exceptions_are_dead_lettered_per_message(
    spark, tmp_path
):
    def handler(records_df):
        return records_df.selectExpr(
            "*",
            "assert_true(amount != 13, 'unlucky') IS NULL",
            "IF(amount = 7, 'odd', NULL)",
        ).toDF(*records_df.columns, "checked", "error")

    amounts = enumerate([1, 13, 7, 4, -1])
    add_file(
        tmp_path,
        MESSAGES,
        [make_message(n, make_record(amount=a), n % 2) for n, a in amounts],
    )
    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    handled_df = ingest.consume(
        stream_table(spark, str(tmp_path), MESSAGES), target, handler
    ).finish()
    assert collect_sorted_tuples(handled_df, "amount") == [(1,), (4,)]
    dead_letters = collect_dicts(
        spark.read.parquet(f"{tmp_path}/output/dead_letters"), "topic_offset"
    )
    assert [row["error_stage"] for row in dead_letters] == [
        "handler",
        "handler",
        "range",
    ]
    assert "unlucky" in dead_letters[0]["error"]
    assert [row["error"] for row in dead_letters[1:]] == ["odd", "invalid"]
    assert (
        dead_letters[0]["payload"] == make_message(1, make_record(amount=13))["payload"]
    )


def test_sink_failure_stops_stream(spark, tmp_path):
    add_file(tmp_path, MESSAGES, [make_message(0, make_record())])
    (tmp_path / "output/handled/batch_id=0").mkdir(parents=True)
    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    with pytest.raises(StreamingQueryException, match="not the output of a job"):
        ingest.consume(stream_table(spark, str(tmp_path), MESSAGES), target).wait()


def test_replayed_batch_preserves_outcomes_and_inserts_once(spark, tmp_path):
    def run_stream(checkpoint_name: str):
        target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/{checkpoint_name}")
        handler = store_feed.make_event_handler(Tokenizer(rows.SAMPLE_SECRET))
        messages_df = stream_table(spark, str(tmp_path), MESSAGES)
        return store_feed.stream_to_store(
            messages_df, open_store(spark, path), target, handler
        ).finish()

    path = f"{tmp_path}/store"
    create_store(make_df(spark, "transaction_events", [rows.event("stored")]), path)
    first_batch = [
        make_record(amount=0.004),
        make_record(),
        make_record(is_fraud=1),
        make_record(transaction_id="stored"),
    ]
    add_file(
        tmp_path,
        MESSAGES,
        [make_message(n, payload) for n, payload in enumerate(first_batch)],
    )
    run_stream("complete")
    ignore_commits = shutil.ignore_patterns("commits")
    shutil.copytree(tmp_path / "complete", tmp_path / "stopped", ignore=ignore_commits)
    second_batch = [
        make_record(amount=42.499),
        make_record(amount=9),
        None,
        make_record(transaction_id="t2"),
    ]
    add_file(
        tmp_path,
        MESSAGES,
        [make_message(n, payload) for n, payload in enumerate(second_batch, 4)],
    )
    assert [
        row["error"] or row["outcome"]
        for row in collect_dicts(run_stream("stopped"), "topic_offset")
    ] == [
        *("amount_check", "inserted", "duplicate", "key_conflict"),
        *("duplicate", "key_conflict", "tombstone", "inserted"),
    ]
    stored_rows = collect_sorted_tuples(
        open_store(spark, path).read(), "transaction_id", "label", "created_at"
    )
    assert stored_rows == [
        ("stored", 0, NOON),
        ("t1", 0, noon_plus(seconds=1)),
        ("t2", 0, noon_plus(seconds=7)),
    ]


def test_running_stream_applies_new_promotions(spark, tmp_path):
    versions = [
        rows.version("v1", -1),
        rows.version("v2", 1),
        rows.version("v3", artifact="{}"),
    ]
    add_file(tmp_path, "model_versions", versions)
    add_file(
        tmp_path,
        "model_promotions",
        [rows.make_promotion(1, "v1", promoted_at=noon_plus(seconds=1))],
    )
    add_file(
        tmp_path,
        MESSAGES,
        [make_message(0, make_record()), make_message(1, make_record())],
    )
    target = StreamTarget(
        f"{tmp_path}/output", f"{tmp_path}/checkpoint", every="0 seconds"
    )
    messages_df = stream_table(spark, str(tmp_path), MESSAGES)
    stream = scoring.score_stream_with_promoted_model(
        messages_df, Registry(spark, str(tmp_path)), target
    )
    try:
        stream.query.processAllAvailable()
        new_promotions = [
            rows.make_promotion(n, f"v{n}", promoted_at=noon_plus(seconds=n + 1))
            for n in (2, 3)
        ]
        add_file(tmp_path, "model_promotions", new_promotions)
        add_file(
            tmp_path,
            MESSAGES,
            [make_message(offset, make_record()) for offset in (2, 3, 4)],
        )
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert collect_sorted_tuples(
        stream.results(), "topic_offset", "model_version", "decision"
    ) == [
        (0, None, None),
        (1, "v1", "approve"),
        (2, "v1", "approve"),
        (3, "v2", "review"),
        (4, "v3", None),
    ]


def test_label_join_distributes_hot_key_across_tasks_without_losing_matches(
    spark, tmp_path
):
    decisions = [
        rows.decision(f"r{n}", "probe" if n % 3 else f"t{n}") for n in range(90)
    ]
    add_file(tmp_path, "model_decisions", decisions)
    add_file(
        tmp_path,
        "label_updates",
        [rows.update(n % 10, "probe", n % 2) for n in range(20)],
    )
    assert hot_transaction_ids(make_df(spark, "model_decisions", decisions)) == [
        "probe"
    ]

    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    joined_df = (
        StreamLauncher(spark, tmp_path, str(tmp_path))
        .stream_delayed_label_join(target)
        .finish()
    )
    expected = sorted(
        (f"r{n}", update_id) for n in range(90) if n % 3 for update_id in range(10)
    )
    assert collect_sorted_tuples(joined_df, "request_id", "update_id") == expected
    assert joined_df.selectExpr("input_file_name()").distinct().count() > 2


def test_label_join_distributes_key_that_becomes_hot_after_startup(spark, tmp_path):
    add_file(
        tmp_path,
        "model_decisions",
        [rows.decision(f"r{n}", "probe") for n in range(60)],
    )
    add_file(tmp_path, "label_updates", [rows.update(1, "probe", 1)])
    for table in ("model_decisions", "label_updates"):
        add_file(tmp_path / "history", table, [])
    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    launcher = StreamLauncher(spark, tmp_path, f"{tmp_path}/history")
    joined_df = launcher.stream_delayed_label_join(target).finish()
    assert (
        joined_df.count() == 60
        and joined_df.selectExpr("input_file_name()").distinct().count() > 1
    )


def test_label_join_watermark_evicts_old_state(spark, tmp_path):
    add_file(
        tmp_path,
        "model_decisions",
        [rows.decision(f"r{n}", f"t{n}") for n in range(50)],
    )
    add_file(
        tmp_path,
        "model_decisions",
        [rows.decision("late", decided_at=noon_plus(days=60))],
    )
    updates = [
        rows.update(1, "t1", 1, noon_plus(days=30)),
        rows.update(2, "t1", 0, noon_plus(days=60)),
    ]
    add_file(tmp_path, "label_updates", updates)

    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    stream = StreamLauncher(spark, tmp_path, str(tmp_path)).stream_delayed_label_join(
        target, "7 days"
    )
    assert collect_sorted_tuples(stream.finish(), "request_id", "update_id") == [
        ("late", 2),
        ("r1", 1),
    ]
    state_operators = [
        state for batch in stream.query.recentProgress for state in batch.stateOperators
    ]
    assert sum(state.numRowsRemoved for state in state_operators) >= 50


def test_published_payloads_match_parsed_records(spark, awkward_dir):
    parsed_rows, validation_results = (
        run_sql(awkward_dir, load_reference_sql()[name]).to_pylist()
        for name in ("parse_transactions", "validate_transactions")
    )
    records = {(row["source_file"], row["line_no"]): row for row in parsed_rows}
    actual = collect_dicts(
        publish_transactions(spark, awkward_dir), "source_file", "line_no"
    )
    assert [(row["source_file"], row["line_no"]) for row in actual] == sorted(
        (row["source_file"], row["line_no"])
        for row in validation_results
        if row["stage"] == "valid"
    )
    for row in actual:
        record, payload = records[row["source_file"], row["line_no"]], json.loads(
            row["payload"]
        )
        record["event_time"] = record["event_time"].isoformat()
        assert list(payload.items()) == [
            (field, record[field]) for field in RECORD_FIELDS
        ]
        assert type(payload["is_new_device"]) is int
        assert row["message_key"] == record["transaction_id"]


def test_publish_is_idempotent_and_delivery_check_fails_on_non_empty_topic(
    spark, tmp_path
):
    raw_df = make_df(
        spark,
        "raw_transactions",
        [
            make_raw_transaction(2),
            make_raw_transaction(3),
            make_raw_transaction(4, amount="0"),
        ],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    assert [
        publishing.publish(raw_df, topic, name) for name in ("one", "one", "two")
    ] == [2, 2, 2]
    partition_offsets = collect_sorted_tuples(
        topic.read(spark), "topic_partition", "topic_offset"
    )
    assert len(set(partition_offsets)) == len(partition_offsets) == 4
    with pytest.raises(DeliveryError, match="2 records were published, but 6"):
        publishing.verify_delivery(
            raw_df, topic, StreamTarget(f"{tmp_path}/out", f"{tmp_path}/saved")
        )


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = spark.sql(
        "SELECT binary('k') AS message_key, binary('{}') AS payload, 'a.csv' AS source_file,"
        " 2L AS line_no"
    )
    records_df = to_kafka_records(messages_df, "one")
    headers = {
        header["key"]: header["value"]
        for header in collect_dicts(records_df)[0]["headers"]
    }
    assert headers == {"publication": b"one", "source_file": b"a.csv", "line_no": b"2"}
    broker_records_df = records_df.selectExpr(
        "*", "3 AS partition", "9L AS offset", f"TIMESTAMP '{NOON}' AS timestamp"
    )
    expected = make_message(9, b"{}", partition=3, received_at=NOON) | {
        "message_key": b"k"
    }
    assert_same_rows(
        from_kafka_records(broker_records_df),
        rows.make_arrow_table(MESSAGES, [expected]),
    )
    assert KafkaTopic.from_url(
        "kafka://a:1,b:2/payments?startingOffsets=latest"
    ) == KafkaTopic("a:1,b:2", "payments", {"startingOffsets": "latest"})
    assert (
        int(KafkaTopic("a:1", "payments").read_options(spark)["maxOffsetsPerTrigger"])
        > 0
    )
