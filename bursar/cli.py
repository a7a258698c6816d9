"""Command-line interface: `python -m bursar <job> --data <folder> --warehouse <folder>`.

CLI options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.catalog import JOBS, Job, summary
from bursar.session import build_session
from bursar.sources.extracts import register_views
from bursar.sources.scratch import scratch_scope
from bursar.sources.warehouse import Warehouse

_DIR_OPTIONS = {
    "data": "the input: extracts, or a warehouse",
    "warehouse": "where the stored tables are kept",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or SQL query. On failure, the process exits with an error."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    with scratch_scope():
        if command in JOBS:
            _run_job(spark, JOBS[command], **options)
        else:
            register_views(spark, options["data"])
            spark.sql(options["statement"]).show(options["show"], truncate=False)


def _run_job(
    spark: SparkSession, job: Job, data: str, warehouse: str, show: int, **options
) -> None:
    if options.get("claim_ids"):
        options["claim_ids"] = spark.range(1).select(
            F.explode(F.lit(options["claim_ids"])).alias("claim_id")
        )
    if "warehouse" in inspect.signature(job).parameters:
        result_df = job(spark, data, warehouse=warehouse, **options)
    else:
        result_df = Warehouse(spark, warehouse).publish(
            f"{job.__name__}_result", job(spark, data, **options)
        )
    if show:
        result_df.show(show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bursar", description="Bank-ledger and insurance-claim jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)

    def add_command(
        name: str, description: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        for option in dir_options:
            subparser.add_argument(
                f"--{option}",
                required=True,
                metavar="FOLDER",
                help=_DIR_OPTIONS[option],
            )
        return subparser

    for name, job in JOBS.items():
        _add_job_options(add_command(name, summary(job), "data", "warehouse"), job)
    sql_parser = add_command(
        "sql", "Print the answer to a Spark SQL query over the tables.", "data"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the first rows of the result",
    )
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name != "warehouse":
            param_type = (typing.get_args(type_hints[name]) or [type_hints[name]])[0]
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def _date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {"type": str},
    date: {"type": _date, "metavar": "YYYY-MM-DD|today"},
    datetime: {"type": _time, "metavar": "YYYY-MM-DDTHH:MM:SS|now"},
    DataFrame: {"type": int, "nargs": "+", "metavar": "ID"},
}
