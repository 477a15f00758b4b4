"""Compute the display width of text in terminal columns.

Widths come from the driver's Python Unicode database (version 15.1 in Python 3.13). They are
passed to Spark as code point ranges, so results do not depend on the JVM's Unicode version.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from tillbook.functions.sql import literal

# Combining marks, format and control characters, and Hangul Jamo vowels and final consonants have zero width.
ZERO_WIDTH_CATEGORIES = ("Mn", "Me", "Cf", "Cc")
JOINING_HANGUL = range(0x1160, 0x1200)

# East Asian Width classes that occupy two columns: wide and full-width.
DOUBLE_WIDTH_CLASSES = ("W", "F")


def display_width(text: str) -> str:
    """Sum the code point widths of ``text``, without normalisation. Emoji sequences are counted per code point."""
    n_zero_width, n_double_width = (
        f"regexp_count({text}, {literal(_char_class_for_width(width))})"
        for width in (0, 2)
    )
    return f"(length({text}) + IF({text} RLIKE '[^ -~]', {n_double_width} - {n_zero_width}, 0))"


@cache
def width_intervals() -> list[tuple[int, int, int]]:
    """Group all code points into contiguous ranges of equal display width, as inclusive ``(first, last, width)``."""
    intervals, start = [], 0
    for width, run in groupby(map(_width, range(sys.maxunicode + 1))):
        end = start + len(list(run))
        intervals.append((start, end - 1, width))
        start = end
    return intervals


def _width(code_point: int) -> int:
    if (
        unicodedata.category(chr(code_point)) in ZERO_WIDTH_CATEGORIES
        or code_point in JOINING_HANGUL
    ):
        return 0
    return (
        2
        if unicodedata.east_asian_width(chr(code_point)) in DOUBLE_WIDTH_CLASSES
        else 1
    )


def _char_class_for_width(width: int) -> str:
    ranges = (
        rf"\x{{{first:x}}}-\x{{{last:x}}}"
        for first, last, char_width in width_intervals()
        if char_width == width
    )
    return f"[{''.join(ranges)}]"
