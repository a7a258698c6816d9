"""Tests for extract readers, warehouse guarantees and scratch storage."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bursar.operators.loading import append_rows
from bursar.sources.extracts import FORMATS, read_table
from bursar.sources.live_tables import LiveTable
from bursar.sources.parallel import run_in_parallel
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from bursar.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, read_stored_rows, table

PAIRS_TABLE = LiveTable("pairs", "id int, value string", "id div 10", ["id"])


def create_pairs_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS pairs (id, value)"
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips(spark, messy_dir, tmp_path, file_format):
    for name in ("bank_customers", "payments"):
        df = read_table(spark, messy_dir, name).replace("", None)
        whitespace_options = {
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        writer = df.write.format(file_format).options(
            **FORMATS[file_format], **whitespace_options
        )
        writer.save(
            str(tmp_path / f"{name}.{file_format}"),
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        )
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path), name)
        ) == collect_sorted_rows(df)


def test_missing_extract_columns_are_read_as_null(spark, tmp_path):
    partial_df = table(spark, "bank_customers", [(1, "Ana", "Savings")]).drop(
        "country", "is_vip"
    )
    partial_df.write.parquet(str(tmp_path / "bank_customers.parquet"))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "bank_customers")) == [
        (1, "Ana", "Savings", None, None)
    ]


def test_missing_table_is_named_in_the_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="claims"):
        read_table(spark, str(tmp_path), "claims")


def test_appended_rows_are_cast_to_table_schema(spark):
    raw_df = spark.sql(
        "SELECT '3.5' AS balance, 7 AS record_id, TIMESTAMP_NTZ '2024-06-01 23:59:00' AS balance_date"
    )
    appended_df = append_rows(
        table(spark, "daily_balance", []), raw_df, TABLES["daily_balance"]
    )
    assert collect_sorted_rows(appended_df) == [
        (7, None, Decimal("3.50"), date(2024, 6, 1))
    ]


def test_update_upserts_and_deletes_rows(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.publish("pairs", create_pairs_df(spark, (1, "a"), (2, "b"), (30, "c")))
    for upserts, deleted_id in (([(2, "B"), (40, "d")], 30), ([(30, "again")], 40)):
        with store.run() as run:
            PAIRS_TABLE.update(
                run,
                create_pairs_df(spark, *upserts),
                removed=create_pairs_df(spark, (deleted_id, "")),
            )
    assert read_stored_rows(spark, warehouse) == {
        "pairs": [(1, "a"), (2, "B"), (30, "again")]
    }


def test_read_is_a_plain_scan_after_many_single_partition_updates(
    spark, warehouse, capsys
):
    store = Warehouse(spark, warehouse)
    log_table = LiveTable("log", "id int, value int", "id")
    log_table.seed(store, create_pairs_df(spark, (0, 0), (1, 0)))
    unchanged_files = store.read_partitions("log", 0).inputFiles()
    for batch in range(1, 51):
        with store.run() as run:
            log_table.update(run, create_pairs_df(spark, (1, batch)))
    stored_df = Warehouse(spark, warehouse).read("log")
    assert collect_sorted_rows(stored_df) == [
        (0, 0),
        *[(1, batch) for batch in range(51)],
    ]
    assert len(stored_df.inputFiles()) == 2 and set(unchanged_files) < set(
        stored_df.inputFiles()
    )
    stored_df.explain()
    assert not re.search("Join|Window|Exchange|Union|Filter ", capsys.readouterr().out)


def test_partition_count_for_random_ids_is_bounded_by_shuffle_partitions(
    spark, warehouse
):
    store = Warehouse(spark, warehouse)
    live_table = LiveTable("spread", "id bigint", "id")
    live_table.seed(
        store,
        spark.range(500).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("id")),
    )
    assert store.read("spread").count() == 500
    assert (
        len(store.read("spread").inputFiles())
        == int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    )


def test_failed_run_publishes_nothing_and_reuses_completed_writes_on_resume(
    spark, warehouse
):
    with pytest.raises(InterruptedError), Warehouse(spark, warehouse).run(
        "nightly"
    ) as run:
        run.append("first", create_pairs_df(spark, (1, "before the stop")))
        raise InterruptedError
    store = Warehouse(spark, warehouse)
    assert store.tables == [] and [run.name for run in store.stopped_runs()] == [
        "nightly"
    ]
    with store.run("nightly") as run:
        run.append("first", create_pairs_df(spark, (1, "after the stop")))
        run.append("second", create_pairs_df(spark, (2, "after the stop")))
    assert read_stored_rows(spark, warehouse) == {
        "first": [(1, "before the stop")],
        "second": [(2, "after the stop")],
    }
    assert store.last_step("nightly") is not None and not store.stopped_runs()


def test_interrupted_run_discards_stale_writes_after_another_run_commits(
    spark, warehouse
):
    store = Warehouse(spark, warehouse)
    store.run("nightly").append("pairs", create_pairs_df(spark, (1, "stale")))
    store.publish("pairs", create_pairs_df(spark, (2, "other")))
    with store.run("nightly") as run:
        run.append("pairs", create_pairs_df(spark, (1, "fresh")))
    assert read_stored_rows(spark, warehouse) == {"pairs": [(1, "fresh"), (2, "other")]}


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    first_writer = Warehouse(spark, warehouse)
    second_writer = Warehouse(spark, warehouse)
    first_writer.publish("pairs", create_pairs_df(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.publish("pairs", create_pairs_df(spark, (1, "second")))
    assert read_stored_rows(spark, warehouse) == {"pairs": [(1, "first")]}


def test_scratch_keeps_only_latest_version_in_checkpoint_dir_until_scope_exits(spark):
    preexisting_df = materialize(spark.range(2))
    with scratch_scope():
        scratch = Scratch(spark)
        assert Path(scratch.root).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        state_df = scratch.save("state", spark.range(3))
        state_df, total = scratch.save_measured(
            "state", state_df.select((F.col("id") + 1).alias("id")), F.sum("id")
        )
        assert collect_sorted_rows(state_df) == [(1,), (2,), (3,)] and total == 6
        assert len(list(Path(scratch.root).iterdir())) == 1
    assert not Path(scratch.root).exists() and preexisting_df.count() == 2


def test_scratch_scope_cleans_up_after_parallel_actions(spark):
    with scratch_scope():
        scratch_spaces = run_in_parallel(
            spark, lambda: Scratch(spark), lambda: Scratch(spark)
        )
    assert not any(Path(scratch.root).exists() for scratch in scratch_spaces)


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir():
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=sc, conf={"spark.sql.warehouse.dir": "books"})
        )
        == "books"
    )


def test_cluster_session_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
