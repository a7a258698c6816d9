"""Tests for license scanning: mentions vs. reference SQL, matching statistics vs. brute force, and edited notices."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bursar.llm import jobs
from bursar.llm.license_texts import LICENSE_NOTICES
from bursar.llm.licenses import scan_licenses
from bursar.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


def run_license_scan(spark, texts: list[str], **options) -> list:
    return sorted(
        scan_licenses(
            make_df(spark, "documents", enumerate(texts)), **options
        ).collect()
    )


def test_sample_mentions_match_reference_sql(spark):
    findings_df = jobs.license_findings(spark, sample_dir("sf0.01"))
    assert_matches_corpus_sql(
        findings_df.filter("score BETWEEN 0 AND 1"),
        sample_dir("sf0.01"),
        "license_mentions",
    )


def test_mentions_match_reference_sql_for_edge_cases_duplicates_and_long_texts(
    spark, tmp_path, dice
):
    fragments = [
        "GNU",
        "general",
        "Public",
        "LICENSE",
        "gnu general public",
        "cc",
        "by",
        "mit",
        "apache",
        "É",
        "2",
    ]
    random_texts = [
        "".join(dice.choice(fragments) + dice.choice(" _-\n\u00a0") for _ in range(30))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in mit",
        "license first",
        "MİT license",
        f"{generate_text(dice, 400_000)} cc-by",
        *random_texts,
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), *[(None, "cc by cc by")] * 2]
    )
    assert_matches_corpus_sql(
        jobs.license_findings(spark, data_dir), data_dir, "license_mentions"
    )


@given(
    st.lists(st.text("123", min_size=1, max_size=10), min_size=1, max_size=4),
    st.text("0123", min_size=1, max_size=40),
)
def test_matching_statistics_equal_brute_force_suffix_search(templates, stream):
    automaton = SuffixAutomaton(
        [list(map(int, template)) for template in templates], alphabet=3
    )
    lengths, _ = automaton.matching_statistics(
        np.array(list(map(int, stream))), np.arange(1, len(stream))
    )
    assert lengths.tolist() == [
        max(
            end - start
            for start in range(end + 1)
            if any(stream[start:end] in template for template in templates)
        )
        for end in range(1, len(stream) + 1)
    ]


def test_distinguishes_similar_notices_inside_code_comments(spark, dice):
    commented_notices = [
        text.replace("\n", "\n * ").upper() for _, text in LICENSE_NOTICES
    ]
    rows = run_license_scan(
        spark,
        [
            f"{generate_text(dice, 30)} /* {notice} */ {generate_text(dice, 30)}"
            for notice in commented_notices
        ],
    )
    for row, (label, _) in zip(rows, LICENSE_NOTICES, strict=True):
        matches = [
            (notice.label, notice.start, notice.end, notice.coverage)
            for notice in row.notices
        ]
        assert matches == [(label, 30, row.n_words - 30, 1)]


def test_chains_matches_across_small_edits_but_not_out_of_order(spark, dice):
    # A synthetic 40-word notice, split into four segments.
    segments = [
        " ".join(f"w{i}" for i in range(start, start + 10))
        for start in range(0, 40, 10)
    ]
    texts = [
        f"{segments[0]} some other words {segments[1]} {segments[3]}",
        " ".join(reversed(segments)),
        f" {generate_text(dice, 13)} ".join(segments),
        "w0 w1 w2",
    ]
    rows = run_license_scan(spark, texts, notices=[("own", " ".join(segments))])
    assert [row.score for row in rows] == [0.75, 0.25, 0.25, 0]
    assert [list(map(tuple, row.notices)) for row in rows] == [
        [("own", 0, 33, 0, 40, 0.75)],
        [],
        [],
        [],
    ]


def test_adds_labels_and_preserves_base_labels(spark, tmp_path):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (2, dict(LICENSE_NOTICES)["mit"]),
        (3, None),
    ]
    findings_df = jobs.license_findings(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(
        findings_df, "doc_id", "base_labels", "labels", "score"
    ) == [
        (1, "cc-by", "all-rights-reserved,cc-by,cc-by-nc", 1),
        (2, "", "mit", 1),
        (3, "", "", 0),
    ]


def test_overwrites_conflicting_columns_and_rejects_template_without_words(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [(1, "MIT License")]), "Score mentions label"
    )
    assert collect_sorted_rows(scan_licenses(docs_df), "score", "n_words", "label") == [
        (1, 2, "clash")
    ]
    with pytest.raises(ValueError):
        scan_licenses(docs_df, notices=[("blank", "...")])
