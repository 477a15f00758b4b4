"""Trimming and fixed-width alignment of text."""

from tillbook.functions.sql import literal

# The only characters treated as whitespace in user input.
WHITE_SPACE = " \t\r\n"


def trim(text: str) -> str:
    """Strip leading and trailing spaces, tabs, CR and LF, preserving non-breaking and other Unicode spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_name(text: str) -> str:
    """Trim an account holder's name, returning null if it is blank."""
    return f"nullif({trim(text)}, '')"


# Alignment never truncates. Text width is measured in code points unless ``own_width`` overrides it.


def align_left(text: str, width: int, own_width: str | None = None) -> str:
    """Pad on the right to ``width``."""
    return f"concat({text}, space({_padding_width(text, width, own_width)}))"


def align_right(text: str, width: int, own_width: str | None = None) -> str:
    """Pad on the left to ``width``."""
    return f"concat(space({_padding_width(text, width, own_width)}), {text})"


def align_centre(text: str, width: int, own_width: str | None = None) -> str:
    """Pad both sides to ``width``. If the padding is odd, the extra space goes on the right."""
    padding = _padding_width(text, width, own_width)
    return f"concat(space(shiftright({padding}, 1)), {text}, space(shiftright({padding} + 1, 1)))"


ALIGNMENTS = {"left": align_left, "right": align_right, "centred": align_centre}


def escape_line_breaks(text: str) -> str:
    """Escape CR, LF and backslashes so that a value stays on one line of a file."""
    for character, escape in (("\\", r"\\"), ("\r", r"\r"), ("\n", r"\n")):
        text = f"replace({text}, {literal(character)}, {literal(escape)})"
    return text


def _padding_width(text: str, width: int, own_width: str | None) -> str:
    return f"{width} - {own_width or f'length({text})'}"
