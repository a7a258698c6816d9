"""Tests for URL filters: rules against SQL, Markov models against a Python reference, and held-out accuracy.

All URLs are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bursar.llm import jobs, markov
from bursar.llm.markov import fit_markov_models
from bursar.llm.urls import ALLOW, BLOCK, SiteRule, filter_urls
from tests.llm.support import (
    assert_matches_corpus_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir

# Each case is (URL, host, path, matching rule, verdict).
MATCHED_URL_CASES = [
    (
        "HTTP://WWW.Example.COM/en/A?b#c",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://awww.example.com/en/x",
        "awww.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("://net/fr/\nx#y", "net", "/fr/\nx", "net/fr/", BLOCK),
    ("http://É.net/es/?to=http://b.com/", "É.net", "/es/", "net/es/", BLOCK),
]
UNMATCHED_URL_CASES = [
    ("http://example.com?/en/", "example.com", ""),
    ("http://example.com:80/en/", "example.com:80", "/en/"),
    ("http://example.net/es", "example.net", "/es"),
    ("http://a.org/" + "x" * 70_000, "a.org", "/" + "x" * 70_000),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_rules_match_sql_on_sample_pages(spark):
    assert_matches_corpus_sql(
        jobs.url_verdicts(spark, sample_dir("sf0.01")),
        sample_dir("sf0.01"),
        "site_rule_matches",
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        pages=enumerate(case[0] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES),
    )
    rows = collect_sorted_rows(jobs.url_verdicts(spark, data_dir))
    assert [row[1:5] for row in rows[: len(MATCHED_URL_CASES)]] == [
        case[1:] for case in MATCHED_URL_CASES
    ]
    for (_, host, path, rule, verdict, probability), case in zip(
        rows[len(MATCHED_URL_CASES) :], UNMATCHED_URL_CASES, strict=True
    ):
        assert (host, path, rule) == (*case[1:], None)
        assert verdict == (BLOCK if probability > 0.5 else ALLOW)


def witten_bell_score(
    examples: list[str], order: int, min_share: float, text: str
) -> float:
    def iter_transitions(string: str):
        symbols = ["start"] * order + [*string.encode(), "end"]
        for end in range(order, len(symbols)):
            yield [
                tuple(symbols[end - length : end]) for length in range(order + 1)
            ], symbols[end]

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    min_count = min_share * transition_counts[()].total()
    log_probs = []
    for contexts, symbol in iter_transitions(text):
        probability = 1 / 257
        for counts in map(transition_counts.__getitem__, contexts):
            discounted_probs = {
                next_symbol: count / (counts.total() + len(counts))
                for next_symbol, count in counts.items()
                if count >= min_count
            }
            probability = (
                discounted_probs.get(symbol, 0)
                + (1 - sum(discounted_probs.values())) * probability
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


@pytest.mark.parametrize(("order", "min_share"), [(0, 1e-9), (3, 1e-9), (6, 0.004)])
def test_markov_model_matches_witten_bell_reference(spark, dice, order, min_share):
    examples = [generate_text(dice, 3, "south") for _ in range(60)] + [""]
    training_df = spark.createDataFrame(
        [(True, text) for text in examples], "label boolean, text string"
    )
    model = fit_markov_models(training_df.coalesce(2), order, min_share)[True]
    texts = [*examples[:5], "", "never seen ∎"]
    expected = [witten_bell_score(examples, order, min_share, text) for text in texts]
    assert model.mean_log_likelihood(pa.array(texts)) == pytest.approx(expected)


def test_model_generalizes_to_unmatched_urls_with_calibrated_probabilities(spark):
    rng = random.Random(2)
    rules = [SiteRule(BLOCK, "a.example", "/"), SiteRule(ALLOW, "b.example", "/")]
    pages = []
    for page_id in range(3000):
        # Odd IDs get spam-like paths. As label noise, 10% of rule-matched pages use the opposite class's host.
        host = "c" if page_id % 3 == 0 else "ba"[(page_id + (rng.random() < 0.1)) % 2]
        pages.append(
            (
                page_id,
                f"http://{host}.example/{generate_text(rng, 25, ('north', 'south')[page_id % 2]).replace(' ', '-')}",
            )
        )
    unmatched_rows = (
        filter_urls(make_df(spark, "pages", pages), rules)
        .where("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 1000
    assert (
        np.mean([(row.verdict == BLOCK) == row.page_id % 2 for row in unmatched_rows])
        >= 0.98
    )
    assert np.mean(
        [row.block_probability for row in unmatched_rows if row.page_id % 2]
    ) == pytest.approx(0.9, abs=0.05)


def test_learns_rare_hosts_with_collected_and_joined_models(spark, monkeypatch):
    rules = [SiteRule(BLOCK, "example", "/a/"), SiteRule(ALLOW, "example", "/b/")]
    urls = [
        f"http://common.example/{prefix}/{'page/' * 20}{index}"
        for prefix in "ab"
        for index in range(1500)
    ]
    urls += ["http://qzjvkwyq.example/a/", "http://qywkvjzq.example/b/", None, "∎"]
    urls += ["http://qzjvkwyq.example/", "http://qywkvjzq.example/"] * 2
    pages = with_conflicting_columns(
        make_df(spark, "pages", enumerate(urls)),
        "text ratio block key block_probability",
    )
    collected = filter_urls(pages, rules).orderBy("page_id").toPandas()
    assert collected.verdict[-4:].tolist() == [BLOCK, ALLOW] * 2

    monkeypatch.setattr(markov, "_COLLECTED_GRAMS", 0)
    monkeypatch.setattr(markov, "_BLOCK_SYMBOLS", 50_000)
    monkeypatch.delattr(markov.MarkovModels, "__getitem__")
    joined = filter_urls(pages, rules).orderBy("page_id").toPandas()
    assert joined.pop("block_probability").tolist() == pytest.approx(
        collected.pop("block_probability").tolist()
    )
    assert joined.equals(collected)


def test_allows_unmatched_urls_when_a_training_class_is_missing(spark):
    rules = [SiteRule(ALLOW, "a.example", "/x"), SiteRule(BLOCK, "example", "/xyz")]
    pages = make_df(
        spark, "pages", [(1, "http://a.example/xyz")] * 2 + [(None, "http://b.test/")]
    )
    verdicts_df = filter_urls(
        with_conflicting_columns(pages, "host Verdict rule text label ratio"), rules
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "verdict", "block_probability", "label"
    ) == [
        (1, BLOCK, None, "clash"),
        (1, BLOCK, None, "clash"),
        (None, ALLOW, None, "clash"),
    ]
