"""Command for running named queries against a data directory."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from riskloom.cli.arguments import (
    Commands,
    add_policy_arguments,
    add_time_argument,
    resolve_policy,
    print_summary,
)
from riskloom.plans.catalog import named_queries
from riskloom.plans.settings import Settings
from riskloom.schema import DEFAULT_MODEL_NAME
from riskloom.sources.tables import write_table

CURRENT_PERIOD = timedelta(days=30)


def _build_settings(args: Namespace) -> Settings:
    current_start = args.current_start or args.now - CURRENT_PERIOD
    return Settings(
        now=args.now,
        reference_end=args.reference_end or current_start,
        current_start=current_start,
        model_name=args.model_name,
        policy=resolve_policy(args),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory and write the result or show the first rows."""
    query_fn = named_queries()[args.name]
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, args.data, *([_build_settings(args)] if takes_settings else [])
    )
    if args.output:
        print_summary(
            rows_written=write_table(result_df, f"{args.output}/{args.name}").count()
        )
    else:
        result_df.show()


def add_commands(commands: Commands) -> None:
    parser = commands.add(query, "data")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in named_queries().items()
    )
    parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--output", help="the folder under which the result is written as Parquet"
    )
    parser.add_argument("--model-name", default=DEFAULT_MODEL_NAME)
    add_time_argument(parser, "--now", "the time that the query looks back from")
    parser.add_argument(
        "--current-start",
        type=datetime.fromisoformat,
        help="default: 30 days before --now",
    )
    parser.add_argument(
        "--reference-end", type=datetime.fromisoformat, help="default: --current-start"
    )
    add_policy_arguments(parser)
