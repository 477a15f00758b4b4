"""Spark SQL expressions for candidate PII spans and the heuristic labeling functions that vote on them.

A vote is 1 (positive), -1 (negative) or 0 (abstain). The patterns are possessive and match only from the
start of a run, so they take linear time and do not grow the stack on long runs of letters or digits.
"""

from dataclasses import dataclass

from tillbook.functions.sql import literal
from tillbook.llm.expressions import let, find_matches, record, running, total

# Maximum length of a span's left context, which also stops at the previous match of the same pattern.
CONTEXT_CHARS = 40

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Amanda Ana Andrew Anna Anne Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Catherine
    Charles Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma Francisco François George Hannah Hans
    Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Karl Kevin
    Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel
    Monika Nicolas Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Steven Susan Thomas Ursula William Wolfgang
""".split()

TITLES = "Mr|Mrs|Ms|Dr|Prof|Mme|Herr|Frau|Sr|Sra"
STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Way"
)
NAME_CUES = "dear|name|named|contact|signed|sincerely|regards|patient|customer|attn"

# A number or code following one of these words usually identifies a thing rather than a person.
NEGATIVE_CUES = "version|release|isbn|order|invoice|serial|sku|commit|checksum|digest|sha|licen[sc]ed?|section"


def _rlike(value: str, pattern: str) -> str:
    return f"{value} RLIKE {literal(pattern)}"


def _vote(in_favour: str = "false", against: str = "false") -> str:
    return f"CASE WHEN {in_favour} THEN 1 WHEN {against} THEN -1 ELSE 0 END"


def _bind_digits(condition: str) -> str:
    return let(condition, digits="regexp_replace(span, '[^0-9]+', '')")


_LUHN_TERM = let(
    "IF(place % 2 = 0, 2 * digit - 9 * (digit DIV 5), digit)",
    digit="int(substr(digits, -place, 1))",
)
_LUHN_SUM = total(f"transform(sequence(1, length(digits)), place -> {_LUHN_TERM})")


@dataclass(frozen=True)
class PiiPattern:
    """Detection rule for one format of a ``kind`` of PII.

    ``pattern`` is applied only if the text meets the ``needs`` precondition. ``form`` and ``gazetteer`` are vote
    expressions over the matched ``span``. If ``certain`` is set, a span that passes the format check is kept
    regardless of the other votes.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    form: str = "0"
    gazetteer: str = "0"
    certain: bool = False


PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(body, '@')",
        cues="e-?mail|mail|mailto|contact|write|reply",
        form="1",
        gazetteer=_vote(
            _rlike("span", r"(?i)\.(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$")
        ),
        certain=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="has_digit",
        cues="ip|address|host|server|client|login",
        form=_vote(r"forall(split(span, '\\.'), part -> double(part) <= 255)", "true"),
        certain=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="has_digit",
        cues="card|visa|mastercard|amex|credit|debit",
        form=_vote(
            _bind_digits(
                f"IF(length(digits) < 12 OR length(digits) > 19, false, {_LUHN_SUM} % 10 = 0)"
            ),
            "true",
        ),
        gazetteer=_vote(
            f"form > 0 AND {_rlike('span', '^(?:4|5[1-5]|3[47]|6011)')}",
            "length(span) < 12",
        ),
        certain=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="has_digit AND contains(body, '+')",
        cues="phone|tel|call|fax|mobile|cell",
        form=_vote(
            _bind_digits("length(digits) >= 9 AND length(digits) <= 15"), "true"
        ),
        gazetteer=_vote(
            "form > 0 AND " + _rlike("span", r"^\+(?:1|33|34|44|49|63|81|86|91)")
        ),
        certain=True,
    ),
    PiiPattern(
        "local_phone",
        r"(?<![0-9+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="has_digit",
        cues="phone|tel|call|fax|mobile|cell",
        form=_vote(
            _rlike("span", r"^(?:\([2-9]|[2-9]..[.-])"), _rlike("span", r"^\(?[01]")
        ),
    ),
    PiiPattern(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="has_digit",
        cues="ssn|social security|taxpayer",
        form=_vote("NOT " + _rlike("span", "^(?:000|666|9)|-00-|-0000"), "true"),
    ),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]{20,}+(?!@)",
        needs="has_digit",
        cues="token|secret|password|passwd|key|apikey|bearer|credential",
        form=_vote(
            f"{_rlike('span', '[a-z][A-Z]')} AND {_rlike('span', '[0-9][A-Za-z]')}"
        ),
        gazetteer=_vote(_rlike("span", "^(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)")),
    ),
    PiiPattern(
        "address",
        r"(?<![\w.])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        needs="has_digit",
        cues="address|lives|living|resides|ship|deliver",
        gazetteer=_vote(_rlike("span", rf" (?:{STREET_TYPES})\b"), "true"),
    ),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?i:{NAME_CUES}) )"
        rf"(?:(?:{TITLES})\.|\p{{Lu}}\p{{Ll}}++)(?: \p{{Lu}}\.)?(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        needs="true",
        cues=NAME_CUES,
        form=_vote(_rlike("span", rf"^(?:{TITLES})\b")),
        gazetteer=_vote(_rlike("span", rf"\b(?:{'|'.join(GIVEN_NAMES)}) "), "form = 0"),
    ),
)

LABELERS = ("form", "boundary", "gazetteer", "context")

# Features the span classifier uses in addition to the votes. The labeling functions do not use them.
CONTEXT_FEATURES = {
    "assigned": _rlike("before", "[:=][ \"']*$"),
    "quoted": _rlike("after", "^[\"'>)]"),
    "opens_sentence": _rlike("before", r"(?:^|\n|[.!?] )\z"),
    "grouped": _rlike("span", "[ -]"),
    "long": "length(span) >= 16",
}


def find_candidate_spans(text: str) -> str:
    """Find the spans of ``text`` matching ``PII_PATTERNS``, with their ``LABELERS`` votes and ``CONTEXT_FEATURES``.

    Each span has ``start``, ``shape`` (the pattern index), ``end`` (exclusive), ``votes`` and ``traits`` (features).
    """
    candidate_arrays = (
        f"IF({rule.needs}, {_find_pattern_candidates(rule, rule_index)}, array())"
        for rule_index, rule in enumerate(PII_PATTERNS)
    )
    return let(
        f"concat({', '.join(candidate_arrays)})",
        body=f"coalesce({text}, '')",
        has_digit=_rlike("body", "[0-9]"),
    )


def _find_pattern_candidates(rule: PiiPattern, rule_index: int) -> str:
    is_partial_token = f"{_rlike('before', r'[\p{L}\p{N}]\.?\z(?<=[^.]|[0-9]\.)')} OR {_rlike('after', r'^(?:\p{L}|\.?[0-9])')}"
    has_positive_cue, has_negative_cue = (
        _rlike("before", rf"(?i)(?<![a-z])(?:{cues})(?![a-z])")
        for cues in (rule.cues, NEGATIVE_CUES)
    )
    votes = [
        "form",
        _vote(against=is_partial_token),
        rule.gazetteer,
        _vote(has_positive_cue, has_negative_cue),
    ]
    candidate = let(
        record(
            start="ends[at] - length(span)",
            shape=str(rule_index),
            end="ends[at]",
            votes=f"array({', '.join(votes)})",
            traits=f"array({', '.join(CONTEXT_FEATURES.values())})",
        ),
        before=f"right(gaps[at], {CONTEXT_CHARS})",
        after="left(gaps[at + 1], 2)",
        form=rule.form,
    )
    # Spark does not return match offsets, so derive them from the cumulative lengths of the matches and gaps.
    candidates = let(
        f"transform(spans, (span, at) -> {candidate})",
        gaps=f"split(body, {literal(rule.pattern)})",
        ends=running("transform(spans, (span, at) -> length(gaps[at]) + length(span))"),
    )
    return let(
        f"IF(size(spans) > 0, {candidates}, array())",
        spans=find_matches("body", rule.pattern),
    )
