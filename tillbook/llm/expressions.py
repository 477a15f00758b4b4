"""Spark SQL expression builders for processing text within a single row."""

from tillbook.functions.sql import literal

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_matches(text: str, pattern: str) -> str:
    """Return an array of the leftmost non-overlapping matches of ``pattern``."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def words(text: str) -> str:
    """Tokenise ``text`` on ASCII whitespace. Splitting on a single space avoids regex matching in the split."""
    return rf"array_remove(split(regexp_replace({text}, '[\t-\r]', ' '), ' '), '')"


def is_non_blank(text: str) -> str:
    """Check whether ``text`` contains a non-whitespace character."""
    return f"btrim({text}, {literal(WHITE_SPACE)}) != ''"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in named ``bindings``, each of which may reference earlier ones.

    Each binding is evaluated once. A column alias does not guarantee this: Spark may inline it into a
    lambda, where it is re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def record(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def total(values: str, zero: str = "0L") -> str:
    """Sum the elements of an array."""
    return f"aggregate({values}, {zero}, (so_far, term) -> so_far + term)"


def running(values: str, combine: str = "{} + {}") -> str:
    """Compute the prefix sums of an array, or a prefix scan with another associative ``combine`` operator.

    Uses a scan whose stride doubles on each pass, because appending one element at a time takes quadratic time.
    """
    strides = (
        "transform(sequence(0, int(log2(size(terms) + 1))), bit -> shiftleft(1, bit))"
    )
    scan_step = f"transform(sums, (term, at) -> IF(at < reach, term, {combine.format('sums[at - reach]', 'term')}))"
    return let(
        f"aggregate({strides}, terms, (sums, reach) -> {scan_step})", terms=values
    )
