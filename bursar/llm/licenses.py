"""License detection using exact matching for names and fuzzy matching for notices.

All templates are indexed in one suffix automaton. A single pass over a text finds the longest
template substring ending at each word. Sufficiently long matches are then chained, in both text
and template order, to find the spans of a notice that the text covers.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased,
so comment markers, punctuation and line breaks never interrupt a match.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bursar.llm.arrays import flatten
from bursar.llm.batches import map_texts, with_struct_fields
from bursar.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from bursar.llm.suffix_automaton import SuffixAutomaton
from bursar.llm.words import Words, byte_mask, split_runs

_WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+")
_IS_WORD_BYTE = byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_MENTION_FIELDS = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
_NOTICE_FIELDS = {
    **_MENTION_FIELDS,
    "template_start": pa.int64(),
    "template_end": pa.int64(),
    "coverage": pa.float64(),
}
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct(_MENTION_FIELDS)),
        "notices": pa.list_(pa.struct(_NOTICE_FIELDS)),
        "score": pa.float64(),
    }
)


class _MatchSpan(NamedTuple):
    """A word range [`start`, `end`) in a text, in which `covered` words match a template in order."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    *,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Scan each row's full `text` and add `n_words`, `mentions`, `notices` and `score`, without a shuffle.

    `mentions` lists every complete match of one of `names`, as zero-based word offsets. `notices` lists
    chains of matches that cover at least `min_coverage` of a notice. Matches must have at least
    `min_match` words (or be an entire shorter notice) and be at most `max_gap` words apart. When several
    notices match the same words, the one with the highest count of matched minus missing words is
    reported; ties go to the first in `notices`. `score` is 1 if there is a mention, and otherwise the
    highest notice coverage of any chain.

    Null or empty texts have no words, no findings and a score of 0. Texts are never truncated,
    duplicate rows get identical results, and empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    scanner = _LicenseScanner(names, notices, min_match, max_gap, min_coverage)
    return with_struct_fields(docs, map_texts("text", scanner.scan, _RESULT_SCHEMA))


class _LicenseScanner:
    """A suffix automaton over all templates (names first), with a mapping from states to template positions."""

    def __init__(
        self,
        names: Sequence[tuple[str, str]],
        notices: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._name_count = len(names)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*names, *notices)]
        template_words = [
            _WORD_PATTERN.findall(text.encode().lower())
            for _, text in (*names, *notices)
        ]
        if min_match < 1 or not all(template_words):
            raise ValueError(
                "min_match must be at least 1, and every name and notice needs a word"
            )
        self._sizes = [len(words) for words in template_words]
        self._vocabulary = sorted({word for words in template_words for word in words})
        word_to_token = {word: token for token, word in enumerate(self._vocabulary, 1)}
        templates = [
            [word_to_token[word] for word in words] for words in template_words
        ]
        self._automaton = automaton = SuffixAutomaton(templates, len(word_to_token))

        # A seed is a minimum-length match, stored as (template id, end offset in the template, length).
        seeds_by_state = defaultdict(list)
        for template_id, tokens in enumerate(templates):
            length = min(min_match, len(tokens))
            for end in range(length, len(tokens) + 1):
                seeds_by_state[automaton.state_of(tokens[end - length : end])].append(
                    (template_id, end, length)
                )
        self._seeds = [
            [
                seed
                for suffix in automaton.suffix_states(state)
                for seed in seeds_by_state[suffix]
            ]
            for state in range(len(automaton))
        ]
        self._shortest_seed = np.array(
            [min((seed[2] for seed in seeds), default=np.inf) for seeds in self._seeds]
        )

    def scan(self, texts: pa.Array) -> dict:
        """Return the license findings for a chunk of texts."""
        data, bounds = flatten(texts)
        words = split_runs(_LOWERCASE_TABLE[data], bounds, _IS_WORD_BYTE[data])
        mentions = [[]] * len(texts)
        notices = [[]] * len(texts)
        scores = np.zeros(len(texts))
        for text_idx, matches in self._long_matches(words).items():
            mentions[text_idx] = self._mentions(matches)
            chains = [
                (template_id, chain)
                for template_id, spans in matches.items()
                if template_id >= self._name_count
                for chain in _chain_matches(spans, self._max_gap)
            ]
            notices[text_idx] = self._best_notices(
                chains, words.bounds[text_idx + 1] - words.bounds[text_idx]
            )
            coverages = (
                chain.covered / self._sizes[template_id]
                for template_id, chain in chains
            )
            scores[text_idx] = 1 if mentions[text_idx] else max(coverages, default=0)
        return {
            "n_words": words.counts,
            "mentions": mentions,
            "notices": notices,
            "score": scores,
        }

    def _long_matches(self, words: Words) -> dict[int, dict[int, list[_MatchSpan]]]:
        """Find the maximal exact matches that contain a seed, grouped by text and template."""
        vocab_indices = pc.index_in(
            words.vocabulary, pa.array(self._vocabulary, pa.large_binary())
        )
        tokens = (vocab_indices.fill_null(-1).to_numpy().astype(np.int64) + 1)[
            words.ids
        ]
        lengths, states = self._automaton.matching_statistics(
            tokens, words.window_starts(2) + 1
        )
        match_lengths = {}
        for position in np.flatnonzero(lengths >= self._shortest_seed[states]).tolist():
            text_idx = int(words.owner[position])
            end = position - int(words.bounds[text_idx]) + 1
            for template_id, template_end, length in self._seeds[states[position]]:
                if length <= lengths[position]:
                    prev_length = match_lengths.pop(
                        (text_idx, template_id, end - 1, template_end - 1), length - 1
                    )
                    match_lengths[text_idx, template_id, end, template_end] = (
                        prev_length + 1
                    )
        matches = defaultdict(lambda: defaultdict(list))
        for (text_idx, template_id, end, template_end), length in match_lengths.items():
            matches[text_idx][template_id].append(
                _MatchSpan(
                    end - length, end, template_end - length, template_end, length
                )
            )
        return matches

    def _mentions(self, matches: dict[int, list[_MatchSpan]]) -> list[tuple]:
        mentions = [
            (span.start, span.end, self._labels[template_id])
            for template_id, spans in matches.items()
            if template_id < self._name_count
            for span in spans
            if span.covered == self._sizes[template_id]
        ]
        return [(label, start, end) for start, end, label in sorted(mentions)]

    def _best_notices(
        self, chains: list[tuple[int, _MatchSpan]], n_words: int
    ) -> list[tuple]:
        """Select chains with enough coverage, best first, skipping any that overlap prior selections by 50% or more."""
        ranked = sorted(
            (self._sizes[template_id] - 2 * chain.covered, template_id, chain)
            for template_id, chain in chains
            if chain.covered / self._sizes[template_id] >= self._min_coverage
        )
        is_assigned = np.zeros(n_words, bool)
        selected = []
        for _, template_id, chain in ranked:
            if is_assigned[chain.start : chain.end].mean() < 0.5:
                is_assigned[chain.start : chain.end] = True
                selected.append(
                    (
                        self._labels[template_id],
                        *chain[:-1],
                        chain.covered / self._sizes[template_id],
                    )
                )
        return sorted(selected, key=lambda notice: notice[1:])


def _chain_matches(matches: list[_MatchSpan], max_gap: int) -> Iterator[_MatchSpan]:
    """Yield the highest-coverage chain ending at each exact match against a single template."""
    active_chains: list[_MatchSpan] = []
    for match in sorted(matches):
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        best = match
        for chain in active_chains:
            n_added = min(
                match.covered,
                match.end - chain.end,
                match.template_end - chain.template_end,
            )
            can_extend = (
                n_added > 0 and match.template_start - chain.template_end <= max_gap
            )
            if can_extend and chain.covered + n_added > best.covered:
                best = chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=chain.covered + n_added,
                )
        active_chains.append(best)
        yield best
