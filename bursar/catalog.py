"""Job registry, used by the CLI and any other caller that runs jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from bursar.plans import (
    activity,
    audits,
    balances,
    claim_analysis,
    claim_processing,
    estimates,
    loads,
    monitoring,
    networks,
    risk,
    scoring,
)
from bursar.streaming import claims, feed, ledger

Job = Callable[..., DataFrame]

_MODULES = (
    loads,
    audits,
    activity,
    balances,
    risk,
    monitoring,
    claim_processing,
    claim_analysis,
    networks,
    estimates,
    scoring,
    ledger,
    feed,
    claims,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def plain_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default options, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
