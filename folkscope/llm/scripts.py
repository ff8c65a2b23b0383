"""Script (writing system) detection based on Unicode ranges."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# A script's id is its index in this tuple. Id 0 is reserved for non-letters.
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)
# Sentinel id for combining marks, which inherit the script of their base character.
MARK = len(SCRIPTS)


@dataclass(frozen=True)
class Letters:
    """Code points normalized for language identification. A word is a run of letters in the same script."""

    points: np.ndarray
    scripts: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> "Letters":
        """Lowercase the letters and zero out everything else. The first and last code points must not be letters."""
        script_table, lowercase_table = _build_lookup_tables()
        scripts = script_table.take(code_points)
        if (scripts == MARK).any():
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(scripts == MARK, 0, np.arange(len(scripts)))
                )
            ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        start_indices = np.flatnonzero(scripts[boundaries])
        return cls(
            lowercase_table.take(code_points) * (scripts > 0),
            scripts,
            boundaries[start_indices],
            boundaries[start_indices + 1],
        )


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables that map every code point to its script id and its lowercase form."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = np.fromiter(
        (
            unicodedata.category(chr(code_point))[0]
            for code_point in range(len(code_points))
        ),
        "U1",
        len(code_points),
    )
    scripts = np.full(len(code_points), SCRIPTS.index("Other"), np.uint8)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            scripts[first : last + 1] = SCRIPTS.index(name)
    scripts[categories != "L"] = 0
    scripts[categories == "M"] = MARK
    uppercase = np.flatnonzero(np.char.isupper(code_points.view("U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return scripts, code_points
