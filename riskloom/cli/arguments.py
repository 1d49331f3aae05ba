"""Shared CLI arguments and helpers that resolve them to objects."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import JobRefused, RegistryError
from riskloom.model import Champion
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.schema import DEFAULT_MODEL_NAME
from riskloom.sources.csv_files import Delivery, read_delivery
from riskloom.sources.data_folder import read_events_at
from riskloom.sources.registry import Registry
from riskloom.sources.store import VersionedTable, open_store
from riskloom.sources.topics import FolderTopic, KafkaTopic, Topic

# Help text for each required path argument.
PATH_ARGUMENT_HELP = {
    "input": "a CSV file, or a folder of them",
    "reference": "the CSV files of the reference period",
    "current": "the CSV files of the current period",
    "output": "the folder under which results are written",
    "store": "the folder of the transaction store",
    "events": "a transaction store, or Parquet files of stored events",
    "updates": "Parquet files of label updates",
    "decisions": "Parquet files of logged decisions",
    "requests": "Parquet files of recorded requests",
    "logs": "Parquet files of log lines",
    "registry": "the folder of the model registry",
    "data": "a data folder, with each table at <name>.parquet",
    "outputs": "the folder under which other jobs have written their results",
    "topic": "kafka://<servers>/<topic>[?<option>=<value>&...], or a folder of messages",
    "checkpoint": "the folder in which the stream keeps its progress",
}

# A command returns False to exit with EXIT_ABORTED.
type Command = Callable[[SparkSession, Namespace], bool | None]


class Commands:
    """Registry of CLI subcommands."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(self, handler: Command, *path_args: str) -> ArgumentParser:
        """Register a subcommand with required paths, using the handler's name and docstring."""
        name = handler.__name__.replace("_", "-")
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for path_arg in path_args:
            parser.add_argument(
                f"--{path_arg}", required=True, help=PATH_ARGUMENT_HELP[path_arg]
            )
        if "registry" in path_args:
            parser.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
        if {"input", "reference"} & set(path_args):
            parser.add_argument(
                "--single-line",
                action="store_true",
                help="no field holds a line break, so large files may be read in parallel",
            )
        return parser


def add_time_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add an optional timestamp argument that defaults to the current time."""
    description = (
        f"{help_text}; an ISO time, UTC unless it has an offset (default: now)"
    )
    parser.add_argument(
        flag, type=datetime.fromisoformat, default=datetime.now(UTC), help=description
    )


def add_policy_arguments(parser: ArgumentParser) -> None:
    """Add ``--policy`` and an override flag for each policy limit."""
    group = parser.add_argument_group("limits")
    group.add_argument(
        "--policy", help="a YAML file of limits, which the flags below override"
    )
    for field in fields(Policy):
        flag = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            flag, type=float, metavar="X", help=f"default: {field.default}"
        )


def resolve_policy(args: Namespace) -> Policy:
    """Return the default policy, overridden by the policy file and then by CLI flags."""
    overrides = {field.name: getattr(args, field.name) for field in fields(Policy)}
    return replace(
        Policy.from_file(args.policy) if args.policy else DEFAULT_POLICY,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def resolve_topic(args: Namespace) -> Topic:
    """Return the Kafka or directory-backed topic specified by ``--topic``."""
    is_kafka = args.topic.startswith("kafka://")
    return KafkaTopic.from_url(args.topic) if is_kafka else FolderTopic(args.topic)


def require_champion(spark: SparkSession, args: Namespace) -> Champion:
    """Return the verified champion model, or abort the job if there is none."""
    champion = Registry(spark, args.registry).champion(args.model_name)
    if champion is None:
        raise RegistryError(f"{args.model_name} has no champion that can be served")
    return champion


def open_existing_store(spark: SparkSession, args: Namespace) -> VersionedTable:
    """Open the transaction store at ``--store``, or abort the job if it does not exist."""
    store = open_store(spark, args.store)
    if not store.exists:
        raise JobRefused(f"there is no transaction store at {args.store}")
    return store


def load_events_from_args(
    spark: SparkSession, args: Namespace, **time_range: datetime
) -> DataFrame:
    """Load the events at ``--events``, optionally filtered by ``since`` or ``before``."""
    return read_events_at(spark, args.events, **time_range)


def load_delivery_from_args(
    spark: SparkSession, args: Namespace, path: str
) -> Delivery:
    """Load the CSV files at ``path``, aborting the job if any header is missing fields."""
    delivery = read_delivery(spark, path, multiline=not args.single_line)
    if rejected := delivery.refused_files.first():
        raise JobRefused(
            f"the header of {rejected.file} lacks {', '.join(rejected.missing_fields)}"
        )
    return delivery


def load_delivery_rows(spark: SparkSession, args: Namespace, path: str) -> DataFrame:
    """Return the rows loaded by ``load_delivery_from_args``."""
    return load_delivery_from_args(spark, args, path).rows


def print_summary(**summary: object) -> None:
    """Print a job's summary as one line of JSON."""
    print(json.dumps(summary, default=str))
