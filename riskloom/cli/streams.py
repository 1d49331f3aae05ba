"""Streaming commands that process all available data or, with ``--every``, run until stopped."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from riskloom.cli.arguments import (
    Command,
    Commands,
    add_policy_arguments,
    add_time_argument,
    require_champion,
    load_events_from_args,
    resolve_policy,
    resolve_topic,
)
from riskloom.operators.privacy import Tokenizer
from riskloom.schema import TABLES
from riskloom.sources.data_folder import read_table_at
from riskloom.sources.registry import Registry
from riskloom.sources.store import open_store
from riskloom.sources.tables import stream_files
from riskloom.streaming import ingest, monitors, scoring, store_feed
from riskloom.streaming.sinks import StreamTarget


def _target(args: Namespace) -> StreamTarget:
    return StreamTarget(args.output, args.checkpoint, args.every)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return resolve_topic(args).stream(spark)


def feed_lake(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic through the range filter into Parquet, partitioned by event date."""
    ingest.ingest_to_lake(_read_message_stream(spark, args), _target(args)).wait()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into typed records and a dead-letter table."""
    ingest.consume(_read_message_stream(spark, args), _target(args)).wait()


def feed_store(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the transaction store, routing rejects to a dead-letter table."""
    store = open_store(spark, args.store)
    handler = store_feed.make_event_handler(Tokenizer.from_environment())
    store_feed.stream_to_store(
        _read_message_stream(spark, args), store, _target(args), handler
    ).wait()


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into a table of deduplicated transactions."""
    ingest.deduplicate(_read_message_stream(spark, args), _target(args)).wait()


def index_logs(spark: SparkSession, args: Namespace) -> None:
    """Stream log lines into a searchable table."""
    ingest.index_logs(
        stream_files(spark, args.logs, TABLES["service_logs"]), _target(args)
    ).wait()


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages with the champion model."""
    messages_df = _read_message_stream(spark, args)
    target = _target(args)
    if args.follow_promotions:
        registry = Registry(spark, args.registry)
        scoring.score_stream_with_promoted_model(
            messages_df, registry, target, args.model_name
        ).wait()
    else:
        scoring.score_stream(messages_df, require_champion(spark, args), target).wait()


def watch_input(spark: SparkSession, args: Namespace) -> None:
    """Monitor the hourly invalid-message rate."""
    monitors.monitor_input_quality(
        _read_message_stream(spark, args), _target(args), resolve_policy(args)
    ).wait()


def watch_drift(spark: SparkSession, args: Namespace) -> None:
    """Monitor hourly drift between the topic and stored reference events."""
    reference_df = load_events_from_args(spark, args, before=args.reference_end)
    monitors.monitor_hourly_drift(
        _read_message_stream(spark, args),
        reference_df,
        _target(args),
        resolve_policy(args),
    ).wait()


def watch_decisions(spark: SparkSession, args: Namespace) -> None:
    """Monitor decision rates over five-minute windows."""
    decisions_df = stream_files(spark, args.decisions, TABLES["model_decisions"])
    monitors.monitor_decision_rate(decisions_df, _target(args)).wait()


def watch_latency(spark: SparkSession, args: Namespace) -> None:
    """Monitor p95 response latency."""
    requests_df = stream_files(spark, args.requests, TABLES["http_requests"])
    monitors.monitor_latency(requests_df, _target(args)).wait()


def watch_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Join decisions with their subsequent label updates."""
    table_paths = {"model_decisions": args.decisions, "label_updates": args.updates}
    monitors.monitor_outcomes(
        *(
            stream_files(spark, path, TABLES[table])
            for table, path in table_paths.items()
        ),
        history=tuple(
            read_table_at(spark, path, table) for table, path in table_paths.items()
        ),
        target=_target(args),
        max_lateness=args.max_lateness,
    ).wait()


def add_commands(commands: Commands) -> None:
    def add_stream_command(handler: Command, *path_args: str) -> ArgumentParser:
        parser = commands.add(handler, *path_args, "output", "checkpoint")
        parser.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
        return parser

    add_stream_command(feed_lake, "topic")
    add_stream_command(consume, "topic")
    add_stream_command(feed_store, "topic", "store")
    add_stream_command(deduplicate, "topic")
    add_stream_command(index_logs, "logs")
    add_stream_command(score_stream, "topic", "registry").add_argument(
        "--follow-promotions",
        action="store_true",
        help="score each message with the version that was promoted when it arrived",
    )
    add_policy_arguments(add_stream_command(watch_input, "topic"))
    drift_parser = add_stream_command(watch_drift, "topic", "events")
    add_policy_arguments(drift_parser)
    add_time_argument(
        drift_parser, "--reference-end", "the reference is the events before this"
    )
    add_stream_command(watch_decisions, "decisions")
    add_stream_command(watch_latency, "requests")
    add_stream_command(watch_outcomes, "decisions", "updates").add_argument(
        "--max-lateness",
        help="bound the state by promising that no row is later than: '7 days'",
    )
