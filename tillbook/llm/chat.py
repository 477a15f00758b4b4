"""Render conversations as chat-templated text with a loss mask, and parse them back, using Spark SQL.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive
turns with the same role are merged into one message, delimited by ``<|im_sep|>`` to preserve turn boundaries.
Roles and text are escaped by inserting a backslash after each ``<`` that precedes ``|`` or a backslash.
Escaped text cannot contain a special token, and removing those backslashes restores the original.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.sql import literal, literal_list, to_aliased_columns, when
from tillbook.llm.expressions import let, record, running
from tillbook.llm.frames import expand_struct, skew_safe_join
from tillbook.operators.ordering import AFTER, BEFORE, order_by_range
from tillbook.sources.workspace import stage

START_TOKEN = "<|im_start|>"
SEPARATOR_TOKEN = "<|im_sep|>"
END = "<|im_end|>\n"

# A newline terminates the role, so newlines within a role are encoded as this token.
LINE_FEED_TOKEN = "<|lf|>"

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_SINGLE_PART_DEFAULTS = {"part": "0L", "resumes": "false", "goes_on": "false"}
_MERGE_CHUNK_SIZE = 32


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_messages``, ``text`` and ``loss_spans``: the ``start``
    and exclusive ``end`` offsets, in code points, of the text of each turn whose role is in ``trained_roles``.
    ``loss_bytes`` holds the same spans as UTF-8 byte offsets.

    Each conversation produces one row, part 0. Conversations longer than ``max_turns`` continue in parts
    1, 2 and so on, so that no task has to hold them in full. The concatenated text does not depend on
    ``max_turns``. If a part continues a message from the previous part, ``open_role`` holds that message's
    role and ``n_messages`` excludes it.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output.
    """
    normalised_df = turns_df.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_aggs = to_aliased_columns(
        turns=f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
    )
    keyed_df = normalised_df.selectExpr("*", "struct(conv_id) AS conversation")
    long_conversations_df = stage(
        keyed_df.groupBy("conversation").count().filter(f"count > {max_turns}")
    )
    if long_conversations_df.isEmpty():
        parts_df = normalised_df.groupBy("conv_id").agg(
            *turn_aggs, *to_aliased_columns(**_SINGLE_PART_DEFAULTS)
        )
    else:
        continuation_aggs = to_aliased_columns(
            resumes="any(resumes)", goes_on="any(goes_on)"
        )
        parts_df = (
            _assign_parts(keyed_df, long_conversations_df, max_turns)
            .groupBy("conv_id", "part")
            .agg(*turn_aggs, *continuation_aggs)
        )
    return parts_df.select(
        "conv_id", "part", expand_struct(expr(_render_turns("turns", trained_roles)))
    )


def parse_turns(text: str, open_role: str = "NULL") -> str:
    """Parse a formatted conversation, or one part of it, into an array of ``role`` and unescaped ``text`` per turn."""
    header_role = _unescape_markers(
        f"replace(header, {literal(LINE_FEED_TOKEN)}, '\\n')"
    )
    message_turns = let(
        f"transform({_split_on_marker('body', SEPARATOR_TOKEN)}, said -> {record(role='speaker', text=_unescape_markers('said'))})",
        header="substring_index(message, '\\n', 1)",
        speaker=f"IF(at = 0, {open_role}, {header_role})",
        body=f"replace(substr(message, IF(at = 0, {len(SEPARATOR_TOKEN) + 1}, length(header) + 2)), {literal(END)})",
    )
    return f"flatten(transform({_split_on_marker(text, START_TOKEN)}, (message, at) -> IF(message = '', array(), {message_turns})))"


def extract_loss_mask_texts(text: str, byte_spans: str) -> str:
    """Extract the unescaped text of each loss mask span as an array. Byte offsets avoid scanning from the start."""
    span_text = _unescape_markers(
        "string(substr(encoded, span.start + 1, span.end - span.start))"
    )
    return let(
        f"transform({byte_spans}, span -> {span_text})", encoded=f"binary({text})"
    )


def compute_round_trip_digests(parts_df: DataFrame) -> DataFrame:
    """Parse the formatted ``parts_df`` and compute checksums for validating each conversation against its source.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each newline-terminated role and text), ``loss_chars``
    and ``loss_sha256`` (over all text in the loss mask), and ``formatted_chars``. Partial SHA-256 digests cannot be
    merged, so both strings for a conversation are collected into one row, which Spark limits to 2 GB.
    """
    parsed = record(
        turns=parse_turns("text", "open_role"),
        loss=f"array_join({extract_loss_mask_texts('text', 'loss_bytes')}, '')",
    )
    transcript = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    conversation_aggs = to_aliased_columns(
        n_turns="sum(size(turns))",
        strings=f"sort_array(collect_list(struct(part, {transcript} AS said, loss)))",
        loss_chars="sum(length(loss))",
        formatted_chars="sum(length(text))",
    )
    conversations_df = (
        parts_df.select("conv_id", "part", "text", expand_struct(expr(parsed)))
        .groupBy("conv_id")
        .agg(*conversation_aggs)
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(strings.said, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(strings.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _assign_parts(
    turns_df: DataFrame, long_conversations_df: DataFrame, max_turns: int
) -> DataFrame:
    """Assign each turn a ``part`` and flag messages that span a part boundary.

    ``resumes`` marks a message continued from the previous part, and ``goes_on`` one that continues in the next.
    Only turns in long conversations need row numbers, which are computed using range partitioning.
    """
    joined_df = skew_safe_join(
        turns_df, long_conversations_df, "conversation", "turn, text", "left"
    )
    partitioned_df, ordering = order_by_range(
        joined_df.filter("count IS NOT NULL"), ["conversation"], _TURN_ORDER
    )
    numbered_df = ordering.running(
        partitioned_df,
        n_before=BEFORE.count(),
        above=BEFORE.nearest("role"),
        below=AFTER.nearest("role"),
    )
    part_columns = to_aliased_columns(
        part=f"n_before DIV {max_turns}",
        resumes=f"n_before % {max_turns} = 0 AND role <=> above",
        goes_on=f"(n_before + 1) % {max_turns} = 0 AND role <=> below",
    )
    single_part_df = joined_df.filter("count IS NULL").select(
        *turns_df.columns, *to_aliased_columns(**_SINGLE_PART_DEFAULTS)
    )
    return single_part_df.unionByName(
        numbered_df.select(*turns_df.columns, *part_columns)
    )


def _merge_adjacent_turns(turns: str) -> str:
    """Merge consecutive same-role turns of the sorted ``turns`` into messages, each with a ``role`` and ``texts``.

    Appending to an array copies it, so the aggregation accumulates only message start indices, in small chunks.
    """
    merge_expr = "IF(get(roles, at - 1) = roles[at], begun, array_append(begun, at))"
    chunk_indices = (
        f"sequence(first, least(first + {_MERGE_CHUNK_SIZE}, size(roles)) - 1)"
    )
    message_starts = f"aggregate({chunk_indices}, CAST(array() AS array<int>), (begun, at) -> {merge_expr})"
    texts = "slice(spoken, first + 1, coalesce(get(firsts, number + 1), size(roles)) - first)"
    return let(
        f"transform(firsts, (first, number) -> {record(role='roles[first]', texts=texts)})",
        roles=f"{turns}.role",
        spoken=f"{turns}.text",
        firsts=f"flatten(transform(sequence(0, size(roles) - 1, {_MERGE_CHUNK_SIZE}), first -> {message_starts}))",
    )


def _render_turns(turns: str, trained_roles: Sequence[str]) -> str:
    header = f"concat({literal(START_TOKEN)}, replace({_escape_markers('message.role')}, '\\n', {literal(LINE_FEED_TOKEN)}), '\\n')"
    is_message_end = (
        "at = size(message.texts) - 1 AND NOT (goes_on AND number = size(messages) - 1)"
    )
    segment = record(
        opening=f"IF(at = 0 AND NOT (resumes AND number = 0), {header}, {literal(SEPARATOR_TOKEN)})",
        body=_escape_markers("said"),
        closing=f"IF({is_message_end}, {literal(END)}, '')",
        trained=f"message.role IN ({literal_list([None, *trained_roles])})",
    )
    result = record(
        n_turns="bigint(size(segments))",
        n_messages="size(messages) - bigint(resumes)",
        text="array_join(written, '')",
        loss_spans=_loss_mask_spans("length"),
        loss_bytes=_loss_mask_spans("octet_length"),
        open_role=when("resumes", "messages[0].role"),
    )
    message_segments = f"transform(message.texts, (said, at) -> {segment})"
    return let(
        result,
        messages=_merge_adjacent_turns(turns),
        segments=f"flatten(transform(messages, (message, number) -> {message_segments}))",
        written="transform(segments, s -> concat(s.opening, s.body, s.closing))",
    )


def _loss_mask_spans(length_func: str) -> str:
    """Compute the body offsets of the ``segments`` with trained roles, measured by the SQL function ``length_func``."""
    span = record(
        start=f"reached - {length_func}(s.closing) - {length_func}(s.body)",
        end=f"reached - {length_func}(s.closing)",
    )
    end_offsets = running(f"transform(written, s -> {length_func}(s))")
    return f"filter(zip_with(segments, {end_offsets}, (s, reached) -> {when('s.trained', span)}), s -> s IS NOT NULL)"


def _escape_markers(text: str) -> str:
    return rf"replace(replace({text}, '<\\', '<\\\\'), '<|', '<\\|')"


def _unescape_markers(text: str) -> str:
    return rf"replace({text}, '<\\', '<')"


def _split_on_marker(text: str, marker: str) -> str:
    return f"split({text}, {literal(re.escape(marker))})"
