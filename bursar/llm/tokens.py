"""Token ids from a `tokenizers` vocabulary file, with each distinct word encoded only once in a worker.

A byte-level BPE tokenizer always starts a new token where white space begins, at a full stop or a
comma after a letter, and at a letter after a lone line break. Cutting texts there and encoding the
pieces separately therefore gives the very same ids, and most pieces have been seen before. Any other
kind of tokenizer gets the texts whole.
"""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bursar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten,
    concat_ranges,
)
from bursar.llm.words import byte_mask

_REMEMBERED_PIECES = 2**19
_PIECES_PER_CALL = 32
_TEXTS_PER_BATCH = 256
_SPLIT_PUNCTUATION = ".,"
_IS_LETTER = byte_mask(string.ascii_letters)
_IS_STOP = byte_mask(_SPLIT_PUNCTUATION)
_IS_BLANK = byte_mask(" \n")
# The last two bytes of each white-space character beyond ASCII.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:], "big")
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]


class Encoder:
    """Encodes texts without adding special tokens, and without any padding or truncation that the file asks for."""

    def __init__(self, definition: str):
        # A task has one core, and every further thread would keep a heap and a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_piece = _supports_splitting(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token is spelled with one character for each of its bytes.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts, end to end, and their bounds."""
        if not self._by_piece:
            return self._encode_whole(texts)
        data, bounds = flatten(texts)
        cuts = _find_split_points(data, bounds)
        numbered = to_binary_array(data, cuts).dictionary_encode()
        pieces = self._remember(numbered.dictionary)[numbered.indices.to_numpy()]
        starts = self._bounds[pieces]
        lengths = self._bounds[pieces + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(cuts, bounds)],
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode those of these distinct pieces that are new, and return the place of each among the known ones."""
        known = self._pieces[:_REMEMBERED_PIECES]
        bounds = self._bounds[: _REMEMBERED_PIECES + 1]
        found = pc.index_in(known, pieces).fill_null(-1).to_numpy()
        places = np.full(len(pieces), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = pieces.filter(places < 0)
        places[places < 0] = len(known) + np.arange(len(new))
        new_ids, new_bounds = self._encode_pieces(new)
        self._pieces = pa.concat_arrays([known, new])
        self._ids = np.concatenate([self._ids[: bounds[-1]], new_ids])
        self._bounds = np.concatenate([bounds, bounds[-1] + new_bounds[1:]])
        return places

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_whole`, but saves calls by joining pieces wherever the tokenizer would cut them again."""
        data, bounds = flatten(pieces)
        starts = bounds[:-1]
        joined = (data[starts] == ord(" ")) & _follows_word(data, starts)
        joined[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, np.append(starts[~joined], len(data)))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings, ids = texts.cast(pa.large_string()).to_pylist(), []
        for start in range(0, len(strings), _TEXTS_PER_BATCH):
            batch = strings[start : start + _TEXTS_PER_BATCH]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(some) for some in ids]
        )


def _supports_splitting(definition: dict) -> bool:
    """Whether the tokenizer is a plain byte-level BPE, in which no token reaches across any of the `_cuts`."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(extra) for extra in extras)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all(
                "!" <= character <= "~" and character not in _SPLIT_PUNCTUATION
                for character in token["content"]
            )
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bounds of the texts, and the places inside them where a token is sure to begin."""
    marks = np.flatnonzero((_IS_BLANK | _IS_STOP)[data])
    is_blank = _IS_BLANK[data[marks]]
    blanks, stops = marks[is_blank], marks[~is_blank]
    blanks = blanks[_follows_word(data, blanks)]
    line_starts = blanks[data[blanks] == ord("\n")] + 1
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = is_cut[blanks] = True
    is_cut[stops[_IS_LETTER[data.take(stops - 1, mode="clip")]]] = True
    is_cut[line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]] = True
    return np.flatnonzero(is_cut)


def _follows_word(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely not white space."""
    last = data.take(places - 1, mode="clip").astype(np.int64)
    ending = data.take(places - 2, mode="clip").astype(np.int64) << 8 | last
    return (last > ord(" ")) & ~np.isin(ending, _WHITESPACE_SUFFIXES, kind="table")
