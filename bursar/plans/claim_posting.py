"""Post claim decisions to the stored claim, payment and fraud case tables.

A claim run persists its decisions first and derives all three table writes from them alone, so any
process can resume an interrupted run. No changes are visible until all three writes have completed.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bursar.operators.claim_decisions import (
    changed_claims,
    claim_fraud_cases,
    claim_payments,
    decide_claims,
    decided_claims,
    with_unposted_flags,
)
from bursar.scale.joins import prefilter_by_keys
from bursar.sources.extracts import read_tables
from bursar.sources.live_tables import CLAIMS, FRAUD_CASES, PAYMENTS, LiveTable
from bursar.sources.parallel import run_in_parallel
from bursar.sources.scratch import materialize, scratch_scope
from bursar.sources.warehouse import Run, Warehouse

POSTING_TABLES = (CLAIMS, PAYMENTS, FRAUD_CASES)
DECISIONS = "claim_decisions"

_RUN_NAME = "claim_run"


@scratch_scope()
def open_books(spark: SparkSession, data_dir: str, warehouse: str | None) -> Warehouse:
    """Open the warehouse, resume any interrupted claim run and merge in the extracts from `data_dir`.

    Ingests new and corrected claims, along with payments and cases that were created externally.
    Existing records are never deleted, and claims already resolved in the warehouse stay resolved.
    """
    store = Warehouse(spark, warehouse)
    resume_interrupted_run(store)
    if data_dir.rstrip("/") != store.folder.root:
        run = store.run()
        extracts = read_tables(
            spark, data_dir, *[table.name for table in POSTING_TABLES]
        )
        run_in_parallel(
            spark,
            *[
                partial(_merge_extract, run, table, df)
                for table, df in zip(POSTING_TABLES, extracts)
            ],
        )
        if run.tables:
            run.publish()
    return store


def _merge_extract(run: Run, table: LiveTable, delivered: DataFrame) -> None:
    if table.name not in run.warehouse.tables:
        table.replace(run, delivered)
        return
    stored = table.read(run.warehouse)
    table.update(
        run,
        materialize(
            changed_claims(stored, delivered)
            if table.key
            else delivered.exceptAll(stored)
        ),
    )


def build_checked_decisions(
    store: Warehouse, policies: DataFrame, now: datetime, claim_ids: DataFrame | None
) -> DataFrame:
    """Decide the stored claims, flagging a payment or case as new only if the claim does not already have one."""
    claims, payments, cases = (table.read(store) for table in POSTING_TABLES)
    if claim_ids is not None:
        payments = prefilter_by_keys(payments, claim_ids, "claim_id")
        cases = prefilter_by_keys(cases, claim_ids, "claim_id")
    return with_unposted_flags(
        decide_claims(claims, policies, now, claim_ids), payments, cases
    )


def begin_run(store: Warehouse, decisions: DataFrame) -> Run:
    """Start a run by persisting its decisions, which must include the `new_payment` and `new_case` columns."""
    run = store.run(_RUN_NAME, uuid.uuid4().hex)
    run.append(DECISIONS, decisions)
    return run


def post_statuses(run: Run, decisions: DataFrame) -> None:
    """Upsert the decided claims with their new status and resolution time."""
    CLAIMS.update(run, decided_claims(decisions))


def post_payments(run: Run, decisions: DataFrame) -> None:
    """Insert the new payments."""
    PAYMENTS.update(run, claim_payments(decisions.filter("new_payment")))


def post_cases(run: Run, decisions: DataFrame) -> None:
    """Insert the new fraud cases."""
    FRAUD_CASES.update(run, claim_fraud_cases(decisions.filter("new_case")))


def post_decisions(run: Run, decisions: DataFrame) -> None:
    """Write statuses, payments and fraud cases in parallel, skipping writes the run has already completed."""
    tasks = [
        partial(post, run, decisions)
        for post in (post_statuses, post_payments, post_cases)
    ]
    run_in_parallel(run.warehouse.spark, *tasks)


def finish_run(run: Run) -> DataFrame:
    """Complete and publish a started run, and return its decisions."""
    decisions = run.written(DECISIONS)
    post_decisions(run, decisions)
    run.publish()
    return decisions


def resume_interrupted_run(store: Warehouse) -> None:
    """Complete the interrupted claim run, if any, using only the state stored in the warehouse."""
    interrupted_runs = [run for run in store.stopped_runs() if run.name == _RUN_NAME]
    if interrupted_runs:
        finish_run(interrupted_runs[0])
