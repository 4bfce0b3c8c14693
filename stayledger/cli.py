"""Command-line interface: ``stayledger <job> <input>`` runs a job, ``stayledger follow ...`` runs a live stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from stayledger.catalog import jobs, streams
from stayledger.operators.views import publish_revenue_function, publish_views
from stayledger.schema import STORED_TABLES
from stayledger.session import session_builder
from stayledger.sources.snapshots import open_tables
from stayledger.streaming.live_desk import DeskStream

# Metavar and converter for an option, keyed by the type of its default. Any other option is a list of names.
_ARGUMENT_TYPES = {
    int: ("N", int),
    float: ("NUMBER", float),
    date: ("DATE", date.fromisoformat),
    datetime: ("TIME", datetime.fromisoformat),
    timedelta: ("HOURS", lambda hours: timedelta(hours=float(hours))),
    MappingProxyType: ("JSON_FILE", lambda path: json.loads(Path(path).read_text())),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayledger").setLevel(logging.INFO)
    options.pop("command")(session_builder().getOrCreate(), **options)


def _run_batch_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: str,
    save: str | None,
    show: int,
    **options,
) -> None:
    result_df = job(spark, source, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(show, truncate=False)


def _run_streaming_job(
    spark: SparkSession,
    stream: str,
    source: str,
    landing: str,
    output: str,
    max_delay: timedelta | None,
    finish: bool,
    **pace,
) -> None:
    job_class = streams()[stream]
    if max_delay is not None and not issubclass(job_class, DeskStream):
        raise SystemExit(
            f"--max-delay doesn't apply to {stream}, for which nothing is ever late"
        )
    job = job_class(
        spark, source, output, **({} if max_delay is None else {"max_delay": max_delay})
    )
    job.start(landing, **pace).awaitTermination()
    if finish:
        job.finish()


def _run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run Spark SQL on the tables, the published views and ``room_type_revenue``."""
    tables = open_tables(spark, source)
    for name in STORED_TABLES:
        tables[name].createOrReplaceTempView(name)
    publish_views(tables)
    # Registering the function eagerly computes all revenue, so skip it for statements that don't use it.
    if "room_type_revenue" in statement.lower():
        publish_revenue_function(tables)
    return spark.sql(statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayledger", description="Run a job on lodging data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs() | {"sql": _run_sql}).items()):
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    follow_parser = subparsers.add_parser(
        "follow", help="Run a streaming job on the files that land in a folder."
    )
    follow_parser.set_defaults(command=_run_streaming_job)
    follow_parser.add_argument("stream", choices=sorted(streams()))
    follow_parser.add_argument("source", help="folder with the tables to start from")
    follow_parser.add_argument(
        "landing", help="folder in which Parquet files of the feed appear"
    )
    follow_parser.add_argument(
        "output", help="folder for the tables and the stream's checkpoint"
    )
    mode_group = follow_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        help='trigger interval such as "1 minute"; by default, stop when caught up',
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: also decide what is still waiting",
    )
    follow_parser.add_argument(
        "--max-files",
        metavar="N",
        type=int,
        help="the most files in one batch; by default, all",
    )
    follow_parser.add_argument(
        "--keep-versions",
        metavar="N",
        type=int,
        help="expire older versions; by default, keep all",
    )
    metavar, parse_hours = _ARGUMENT_TYPES[timedelta]
    follow_parser.add_argument(
        "--max-delay",
        metavar=metavar,
        type=parse_hours,
        help="when a desk call is late; default: 24",
    )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(command=_run_batch_job, job=job)
    _, source_param, *other_params = inspect.signature(job).parameters.values()
    parser.add_argument("source", metavar=source_param.name)
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to this new folder as Parquet"
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print if it isn't saved",
    )
    for parameter in other_params:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                flag,
                metavar="DIR",
                required=True,
                help="folder for the tables that the job writes",
            )
        elif default is parameter.empty:
            parser.add_argument(parameter.name)
        elif type(default) in _ARGUMENT_TYPES:
            metavar, converter = _ARGUMENT_TYPES[type(default)]
            parser.add_argument(
                flag,
                metavar=metavar,
                type=converter,
                default=default,
                help=f"default: {default}",
            )
        else:
            parser.add_argument(flag, nargs="+", default=default)
