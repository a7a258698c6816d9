"""Tests for sequence packing: token ID round trips, per-window source proportions and round-robin scheduling."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bursar.llm import recipe, tokens
from bursar.llm.packing import assemble_sequences, pack_documents
from bursar.llm.round_robin import SHARE_BITS, DeficitRoundRobin, Routes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def assert_round_trip(
    pieces: list, docs: list[tuple], tokenizer: Tokenizer, window: int
) -> None:
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = by_document[piece.doc_id, piece.copy, piece.doc_tokens]
        assert piece.start == len(ids) and 4 * piece.length == len(piece.ids) > 0
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text, *_ in docs
    ]
    assert Counter(
        (doc_id, tuple(ids))
        for (doc_id, _, size), ids in by_document.items()
        if size == len(ids)
    ) == Counter(expected)
    for sequence_id in range(len(by_sequence)):
        offsets, lengths = zip(*sorted(by_sequence[sequence_id]))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) == window or (
            sum(lengths) < window and sequence_id == len(by_sequence) - 1
        )


def count_tokens_by_window(pieces: list) -> dict[int, Counter]:
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return windows


def test_sample_round_trips_and_windows_preserve_source_proportions(spark, tokenizer):
    docs_df = recipe.read_table(spark, sample_dir("sf0.001"), "documents")
    pieces = recipe.pack_with_checksums(docs_df).collect()
    assert_round_trip(
        pieces, collect_sorted_rows(docs_df, "doc_id", "text"), tokenizer, 1024
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    windows = count_tokens_by_window(pieces)
    totals = sum(windows.values(), Counter())
    for window_id in range(len(windows) - 1):
        assert all(
            abs(windows[window_id][source] - 1024 * totals[source] / totals.total()) < 3
            for source in totals
        )


def test_edge_cases_duplicates_and_long_texts_round_trip_regardless_of_partitioning(
    spark, tokenizer_file, tokenizer, dice, as_if_huge
):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "again <|endoftext|>", None)
    ] * 40
    rows += [(20, generate_text(dice, 20_000), "long"), (21, "a few words", "rare")]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", rows), "ids serial copy place start queue identity"
    )
    packed_dfs = [
        pack_documents(df, tokenizer_file, end_id=0, window=100)
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert_round_trip(packed_dfs[0].collect(), rows, tokenizer, 100)
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])


def test_weights_apply_until_source_is_exhausted_and_unweighted_sources_come_last(
    spark, tokenizer_file
):
    rows = [(doc_id, " a" * 99, source) for doc_id, source in enumerate("xxxyyyz")]
    weights = {"x": 3, "y": 1, "absent": 5}
    pieces_df = pack_documents(
        make_df(spark, "documents", rows),
        tokenizer_file,
        end_id=0,
        window=100,
        weights=weights,
    )
    windows = count_tokens_by_window(pieces_df.collect())
    assert [windows[window_id] for window_id in range(7)] == [
        {"x": 75, "y": 25}
    ] * 4 + [{"y": 100}] * 2 + [{"z": 100}]


def test_many_small_sources_share_one_queue(spark, tokenizer_file, tokenizer):
    rows = [
        (doc_id, " a" * 9, "large" if doc_id % 2 else f"site{doc_id}")
        for doc_id in range(10_000)
    ]
    docs_df = make_df(spark, "documents", rows)
    pieces = pack_documents(
        docs_df, tokenizer_file, end_id=0, window=100, max_queues=2
    ).collect()
    assert_round_trip(pieces, rows, tokenizer, 100)
    assert all(
        token_counts["large"] == 50
        for token_counts in count_tokens_by_window(pieces).values()
    )


def compute_expected_tokens(totals: Counter, weights: dict, capacity: int) -> dict:
    """Allocate capacity by weight, redistributing exhausted sources' surplus. Unweighted sources share the rest."""
    allocations = {}
    for group in (
        weights,
        {source: total for source, total in totals.items() if not weights.get(source)},
    ):
        remaining_weight = sum(group.values())
        for source in sorted(
            filter(group.get, group), key=lambda source: totals[source] / group[source]
        ):
            allocations[source] = min(
                totals[source], capacity * group[source] / remaining_weight
            )
            capacity = capacity - allocations[source]
            remaining_weight = remaining_weight - group[source]
    return allocations


@pytest.mark.parametrize(
    ("weighted", "window"), [(False, 1024), (False, 100), (True, 1024)]
)
def test_windows_preserve_proportions_with_hundreds_of_sources(
    spark, tokenizer_file, tokenizer, dice, weighted, window
):
    sources = [None, *(f"site{i}" for i in range(299))]
    rows = [
        (doc_id, " a" * dice.randrange(10, 120), source)
        for doc_id, source in enumerate(sources * 2)
    ]
    weights = (
        {source: (9, 1, 0)[i % 3] for i, source in enumerate(sources)}
        if weighted
        else None
    )
    docs_df = make_df(spark, "documents", rows)
    pieces = pack_documents(
        docs_df, tokenizer_file, end_id=0, window=window, weights=weights
    ).collect()
    assert_round_trip(pieces, rows, tokenizer, window)
    windows = count_tokens_by_window(pieces)
    totals, cumulative = sum(windows.values(), Counter()), Counter()
    expected_cumulative = [
        compute_expected_tokens(totals, weights or totals, i * window)
        for i in range(len(windows) + 1)
    ]
    for window_id, (before, after) in enumerate(pairwise(expected_cumulative)):
        cumulative += windows[window_id]
        assert (
            max(
                abs(windows[window_id][source] - (after[source] - before[source]))
                for source in sources
            )
            < 3
        )
        assert max(abs(cumulative[source] - after[source]) for source in sources) < 6


def test_binary_split_allocation_is_exact_for_trillions_of_tokens():
    left_tokens = 3 * 10**13 + 1
    total_tokens = 7 * 10**13 + 5
    window = 1024
    splits = np.array(
        [
            [[left_tokens, total_tokens - left_tokens]],
            [[total_tokens, total_tokens]],
            [[0, 1]],
        ]
    )
    routes = Routes(
        DeficitRoundRobin([total_tokens], [1], window), np.zeros(2, int), *splits
    )
    queues = np.arange(2)
    for window_id in (0, 12_345_678_901, total_tokens // window - 1):
        before, after, offsets = routes.turns(queues, np.full(2, window_id))
        assert (
            before[0] == window_id * window * left_tokens // total_tokens
            and before.sum() == window_id * window
        )
        assert offsets.tolist() == [0, after[0] - before[0]]
        assert (
            routes.window_of(queues, before).tolist()
            == routes.window_of(queues, after - 1).tolist()
            == [window_id] * 2
        )


@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 5)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_schedule_matches_iterative_deficit_round_robin(queues, window):
    schedule = DeficitRoundRobin(*zip(*queues), window)
    remaining = list(schedule.lengths)
    deficits = [0] * len(queues)
    for window_id in range(-(-sum(remaining) // window)):
        capacity = min(window, sum(remaining))
        allocations = []
        for queue, share in enumerate(schedule.shares):
            deficits[queue] += capacity * share
            allocations.append(
                min(
                    max(
                        deficits[queue] >> SHARE_BITS,
                        capacity - sum(remaining[queue + 1 :]),
                        0,
                    ),
                    remaining[queue],
                )
            )
            deficits[queue] -= allocations[-1] << SHARE_BITS
            remaining[queue], capacity = (
                remaining[queue] - allocations[-1],
                capacity - allocations[-1],
            )
        before, after, offsets = schedule.turns(
            np.arange(len(queues)), np.full(len(queues), window_id)
        )
        assert (
            (after - before).tolist() == allocations
            and offsets.tolist() == [0, *accumulate(allocations[:-1])]
            and not capacity
        )


def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, dice):
    fragments = [*"  \n\n\t\r'sa1..,é\u00a0\u2003\x85\x1f漢", "the", "<|endoftext|>"]
    texts = [
        "".join(dice.choices(fragments, k=dice.randrange(14))) for _ in range(20_000)
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_full_word_cache_does_not_change_token_ids(
    encoder, tokenizer, dice, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 50)
    for text in (generate_text(dice, 300) for _ in range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(("last", "padded"), [(4, 4), (5, 8)])
def test_pads_sequences_unless_length_is_power_of_two(spark, last, padded):
    def to_bytes(ids) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 3, 5, to_bytes([2] * 5)),
        (0, 0, 3, to_bytes([1] * 3)),
        (1, 0, last, to_bytes([3] * last)),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(pieces_df, pad_id=9, window=8)) == [
        (0, 8, to_bytes([1] * 3 + [2] * 5)),
        (1, last, to_bytes([3] * last + [9] * (padded - last))),
    ]
