"""Unicode script detection and script-aware word splitting."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bursar.llm.arrays import lengths_to_offsets, flatten
from bursar.llm.words import Words, split_runs

# Inclusive code point ranges of the major scripts. All other letters map to a single fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_COUNT = _OTHER_SCRIPT + 1
_COMBINING_MARK = 255


def split_words_by_script(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words, the script id of each word, and the text offsets in code points.

    A word is a run of letters in one script. Combining marks attach to the word they follow.
    The vocabulary is encoded as UTF-32.
    """
    code_points = np.frombuffer(
        flatten(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    counts = np.bincount(code_points)
    lower_lookup = np.zeros(len(counts), np.uint32)
    script_lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        lower_lookup[code_point], script_lookup[code_point] = ord(
            chr(code_point).lower()[0]
        ), _get_script(code_point)
    scripts = script_lookup[code_points]
    if _COMBINING_MARK in script_lookup:
        text_starts = offsets[offsets < len(code_points)]
        scripts[text_starts[scripts[text_starts] == _COMBINING_MARK]] = _NO_LETTER
        scripts = scripts[
            np.maximum.accumulate(
                np.where(scripts == _COMBINING_MARK, 0, np.arange(len(code_points)))
            )
        ]
    words = split_runs(lower_lookup[code_points], offsets, scripts)
    return words, scripts[words.starts], offsets


def _get_script(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return _COMBINING_MARK if category == "M" else _NO_LETTER
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= code_point <= last for first, last in ranges):
            return script_id
    return _OTHER_SCRIPT
