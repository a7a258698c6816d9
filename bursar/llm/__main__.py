"""Command-line interface for corpus jobs: `python -m bursar.llm <job> --data <folder> --out <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from bursar.llm import jobs
from bursar.session import build_session
from bursar.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="bursar.llm", description="Training-corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            subparser.add_argument(
                "--data",
                required=True,
                metavar="FOLDER",
                help="holds the corpus tables",
            )
            subparser.add_argument(
                "--out",
                required=True,
                metavar="FOLDER",
                help="a new folder for the result",
            )
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    with scratch_scope():
        options.job(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
