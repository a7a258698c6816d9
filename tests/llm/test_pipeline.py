"""Tests for the corpus pipeline on synthetic data with known quality issues, and for every job on empty tables."""

from __future__ import annotations

import inspect
import random
from collections import Counter

import pytest

import corpus_pipeline
from bursar.llm import jobs
from bursar.llm.__main__ import main
from bursar.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir

JOBS = [
    job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
]
CLEAN_DOC_IDS = set(range(60))
NO_LANGUAGE = {100, 101, 102}
POOR = {200, 201, *range(210, 220)}
COPIES = {300, 301}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = random.Random(3)
    clean_rows = [
        (doc_id, generate_text(rng, 100, lang), "ab"[doc_id % 2], lang)
        for doc_id, lang in zip(CLEAN_DOC_IDS, ["north", "east"] * 30)
    ]
    bad_texts = {
        100: None,
        101: " ".join(map(str, range(80))),
        102: "漢字 " * 80,
        200: generate_text(rng, 49),
        201: f"{generate_text(rng, 10)}\n" * 10,
        **{
            doc_id: generate_text(rng, 100).replace(" ", "$$$ ")
            for doc_id in range(210, 220)
        },
        300: clean_rows[0][1],
        301: f"{clean_rows[2][1]} {generate_text(rng, 5)}",
    }
    rows = [*clean_rows, *[(doc_id, text, "a") for doc_id, text in bad_texts.items()]]
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=rows, labels=labels
    )


def test_each_stage_drops_only_expected_documents(
    spark, planted_dir, tokenizer_file, monkeypatch
):
    stage_inputs = {}

    def wrap_stage(name, stage):
        def spy_stage(spark, docs_df, sf_dir):
            assert docs_df.columns == SCHEMAS["documents"].names
            stage_inputs[name] = Counter(
                doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
            )
            return stage(spark, docs_df, sf_dir)

        return name, spy_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    assert stage_inputs["language_id"] == Counter(
        CLEAN_DOC_IDS | COPIES | POOR | NO_LANGUAGE
    )
    assert stage_inputs["quality_rules"] == Counter(CLEAN_DOC_IDS | COPIES | POOR)
    assert stage_inputs["near_dedup"] == Counter(CLEAN_DOC_IDS | COPIES)
    assert stage_inputs["mixing"] == Counter(CLEAN_DOC_IDS)
    assert Counter(doc_id % 2 for doc_id in stage_inputs["packing"].elements()) == {
        0: 20,
        1: 40,
    }
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == stage_inputs["packing"]
    )


def test_all_stages_handle_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, planted_dir, tokenizer_file, dice
):
    null_id_row = (None, generate_text(dice, 60), None, None)
    long_row = (50, generate_text(dice, 20_000), None, "north")
    rows = [*enumerate(EDGE_CASE_TEXTS), null_id_row, null_id_row, long_row, long_row]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", rows),
        "score kept size node row copies identity ids weight",
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.columns == columns
    assert [row[:4] for row in collect_sorted_rows(docs_df)] == [long_row, null_id_row]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, planted_dir)
    assert collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id") == [
        (50,),
        (None,),
    ]


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_file, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_job_output_as_parquet(spark, tmp_path):
    main(
        [
            "license_findings",
            "--data",
            sample_dir("sf0.001"),
            "--out",
            str(tmp_path / "found"),
        ]
    )
    assert "base_labels" in spark.read.parquet(str(tmp_path / "found")).columns
