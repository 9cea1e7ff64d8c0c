"""Command-line interface. Arguments are derived from each job's function signature to keep the two in sync."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import IntegrityError, ScriptError, SplitError
from shelfcast.plans import (
    dataset,
    forecasting,
    incremental,
    ingest,
    reports,
    sql_script,
    weekly,
)
from shelfcast.queries.catalog import discover_queries
from shelfcast.session import build_session
from shelfcast.streaming import customers, demand, exports, forecasts, lines

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    ingest.load_transactions,
    ingest.import_tables,
    ingest.verify_mirror,
    ingest.verify_exports,
    ingest.ingest_exports,
    ingest.quarantine_exports,
    dataset.build_panel,
    dataset.backfill_panel,
    reports.profile_lines,
    reports.analyse_panel,
    sql_script.run_sql,
    reports.score_customers,
    reports.estimate_reach,
    forecasting.split_panel,
    forecasting.evaluate_model,
    forecasting.evaluate_log,
    forecasting.build_and_evaluate,
    forecasting.forecast_ahead,
    weekly.forecast_weekly,
    incremental.merge_clean_lines,
    incremental.upsert_daily_demand,
    incremental.refresh_panel,
    incremental.append_feature_days,
    incremental.upsert_forecasts,
    lines.stream_clean_lines,
    lines.stream_quality,
    demand.stream_daily_demand,
    demand.stream_rolling_demand,
    demand.stream_top_products,
    demand.stream_late_demand,
    customers.stream_customer_totals,
    forecasts.stream_lag_features,
    forecasts.stream_model_scoring,
    forecasts.stream_forecast_errors,
    exports.stream_exports,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query and print the first rows of its result."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    spark = build_session(local_cores=arguments.local_cores)
    try:
        arguments.run(spark, arguments).show(
            arguments.show, truncate=False, vertical=arguments.vertical
        )
    except (FileExistsError, IntegrityError, ScriptError, SplitError) as error:
        parser.exit(1, f"shelfcast: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a ``query`` subcommand for the predefined queries."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand analytics and forecasting."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of a submitted session",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--vertical", action="store_true", help="print one value per line"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for job in JOBS:
        command = _add_command(subparsers, job.__name__.replace("_", "-"), job)
        command.set_defaults(run=_run_job, job=job)
        for parameter in _parameters(job):
            _add_argument(
                command, parameter.name, parameter.annotation, parameter.default
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of standard tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        command = _add_command(query_subparsers, name, query)
        command.set_defaults(run=_run_query, query=query)
        command.add_argument("data_dir")
        command.add_argument(
            "--output", help="store the result as Parquet in this new folder"
        )
    return parser


def _add_command(
    subparsers: argparse.Action, name: str, function: Job
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    return subparsers.add_parser(name, help=summary, description=description)


def _parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    command: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a positional argument if the parameter is required, otherwise an option (one per field for a dataclass)."""
    flag = f"--{name.replace('_', '-')}"
    value_type = next(
        (type_arg for type_arg in get_args(annotation) if type_arg is not NoneType),
        annotation,
    )
    parse = date.fromisoformat if value_type is date else value_type
    if default is inspect.Parameter.empty:
        command.add_argument(name, type=parse)
    elif dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_argument(command, field.name, field.type, getattr(default, field.name))
    elif annotation is bool:
        command.add_argument(flag, action="store_true")
    else:
        nargs = "+" if get_origin(annotation) is Sequence else None
        command.add_argument(
            flag, type=parse, nargs=nargs, default=default, help="default: %(default)s"
        )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    arg_values = vars(arguments)

    def get_value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.default):
            fields = dataclasses.fields(parameter.default)
            return parameter.annotation(
                **{field.name: arg_values[field.name] for field in fields}
            )
        return arg_values[parameter.name]

    return arguments.job(
        spark,
        **{
            parameter.name: get_value(parameter)
            for parameter in _parameters(arguments.job)
        },
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = arguments.query(spark, arguments.data_dir)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return spark.read.parquet(arguments.output)
