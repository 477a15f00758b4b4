"""Text quality rules in Spark SQL: basic counts and distances from per-language reference distributions.

Each text is summarized by two histograms: character classes, and occurrences of its language's most
common words. Each is compared with the language's reference by Jensen-Shannon distance. The first
detects all-caps text, symbol-heavy text and numeric tables; the second detects menus and keyword lists.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillbook.functions.sql import (
    columns,
    literal,
    literal_list,
    to_aliased_columns,
    when,
)
from tillbook.llm.expressions import let, find_matches, record, total, words
from tillbook.llm.frames import expand_struct, skew_safe_join, unpack_columns
from tillbook.sources.workspace import stage, stage_coalesced

# ASCII whitespace, lowercase letters, caseless letters, uppercase letters, digits and prose punctuation.
# All other characters, including symbols, form one additional class.
PUNCTUATION = r".,;:?'\"()、。，،।\p{Pd}\p{Z}"
CHARACTER_CLASSES = (
    r"\s",
    r"a-z\p{Ll}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    PUNCTUATION,
)

# Number of leading character classes that together cover the bulk of prose in any script.
_N_BULK_CLASSES = 3

# Words are normalized by stripping these characters from both ends and lowercasing.
EDGE_PUNCTUATION = ".,;:!?'\"()«»¡¿‘-’“-”"

# Matches a full run at either end of a word. The pattern starts with the class, so other characters fail in one check.
_EDGE_PUNCTUATION_PATTERN = r"{0}(?<!{0}{0})(?:(?<!\S{0}){0}*+|{0}*+(?!\S))".format(
    f"[{EDGE_PUNCTUATION}]"
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and size settings for the reference distributions."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    # Short texts diverge by chance, so this multiple of the expected sampling error is subtracted from the divergence.
    noise_allowance: float = 2.0
    n_common_words: int = 16
    min_reference_docs: int = 5


def check_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep_text: bool = False
) -> DataFrame:
    """Apply the quality rules to each row's full ``text``, which is dropped unless ``keep_text`` is set. Adds:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
      one) and ``n_repeat_words`` (words in trigrams that occur more than once).
    * ``base_failed``: the text is too short to evaluate, or too repetitive.
    * ``character_distance`` and ``word_distance``, from 0 to 1, adjusted for sampling noise.
    * ``kept``: the text passes the base rules and both distances are within their thresholds.

    One reference per ``lang`` is computed from all of ``docs``; ties between common words are broken by sort order.
    An unlabelled text is compared with the language whose common words it matches most, provided it contains at
    least half of them. The remaining unlabelled texts are treated as one additional language. If a language has
    fewer than ``min_reference_docs`` passing texts, the word distance is null and the characters are compared with
    the whole corpus, regardless of script. A null distance never rejects a text.

    A null text is treated as empty, duplicate rows are each evaluated, and an empty input returns no rows.
    """
    passthrough = struct("*") if keep_text else struct("*").dropFields("text")
    # Wrap the language in a struct to make the join key null-safe.
    texts = docs.select(
        passthrough.alias("row"), "text", *to_aliased_columns(language="struct(lang)")
    )
    common_words = stage_coalesced(_common_words(texts, rules.n_common_words))
    with_common_words = skew_safe_join(
        _with_predicted_language(texts, common_words),
        common_words,
        "language",
        "text",
        "left",
    )
    metrics = with_common_words.select(
        "row",
        "language",
        expand_struct(expr(_text_metrics("coalesce(common_words, array())"))),
    )
    fails_base_rules = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = stage(metrics.withColumns(columns(base_failed=fails_base_rules)))

    references = stage_coalesced(_reference_distributions(metrics, rules))
    corpus_reference = references.filter("language IS NULL").first()
    scored = skew_safe_join(metrics, references, "language", "by_class", "left")
    distances = _reference_distances(
        corpus_reference and corpus_reference.characters, rules.noise_allowance
    )
    scored = scored.select("*", expand_struct(expr(distances)))
    is_outlier = f"character_distance > {rules.max_character_distance} OR word_distance > {rules.max_word_distance}"
    flagged = scored.withColumns(
        columns(kept=f"NOT base_failed AND ({is_outlier}) IS NOT TRUE")
    )
    return unpack_columns(
        flagged,
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def _distinct_words(text: str) -> str:
    """Return SQL for the distinct normalized words in ``text``."""
    normalized = (
        f"regexp_replace(lower({text}), {literal(_EDGE_PUNCTUATION_PATTERN)}, '')"
    )
    return f"array_distinct({words(normalized)})"


def _find_word_matches(text: str, vocabulary: str) -> str:
    """Return SQL that finds all occurrences of the normalized words in the ``vocabulary`` array in one regex pass."""
    prefix = rf"\s[{EDGE_PUNCTUATION}]*+(\Q"
    suffix = rf"\E)[{EDGE_PUNCTUATION}]*+(?!\S)"
    pattern = f"concat({literal(prefix)}, array_join({vocabulary}, {literal(r'\E|\Q')}), {literal(suffix)})"
    return f"IF(size({vocabulary}) > 0, regexp_extract_all(' ' || lower({text}), {pattern}, 1), array())"


def _common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top words, ranked by document frequency so that no single text can skew the list."""
    doc_words = texts.selectExpr(
        "language", f"explode({_distinct_words('text')}) AS word"
    )
    # Spark applies the top-N limit within each task before shuffling by language.
    rank_expr = (
        "row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS place"
    )
    top_words = (
        doc_words.groupBy("language.lang", "word")
        .count()
        .selectExpr("*", rank_expr)
        .filter(f"place <= {top_n}")
    )
    word_lists = top_words.groupBy("lang").agg(
        *to_aliased_columns(common_words="sort_array(collect_list(word))")
    )
    return word_lists.selectExpr("struct(lang) AS language", "common_words")


def _with_predicted_language(texts: DataFrame, common_words: DataFrame) -> DataFrame:
    """Assign the most likely language to unlabelled texts, breaking ties by language name."""
    if common_words.filter("language.lang IS NULL").isEmpty():
        return texts
    unlabelled = texts.filter("language.lang IS NULL").selectExpr(
        "*", "xxhash64(text) AS digest"
    )
    language_words = common_words.filter("language.lang IS NOT NULL").selectExpr(
        "struct(language, size(common_words) AS n_common) AS owner",
        "explode(common_words) AS word",
    )
    languages_by_word = stage_coalesced(
        language_words.groupBy("word").agg(
            *to_aliased_columns(owners="collect_list(owner)")
        )
    )
    doc_words = unlabelled.selectExpr(
        "digest", f"explode({_distinct_words('text')}) AS word"
    )
    matches = (
        skew_safe_join(doc_words, languages_by_word, "word", "digest")
        .selectExpr("digest", "word", "inline(owners)")
        .distinct()
    )
    candidates = (
        matches.groupBy("digest", "language", "n_common")
        .count()
        .filter("2 * count >= n_common")
    )
    predictions = stage_coalesced(
        candidates.groupBy("digest").agg(
            *to_aliased_columns(guess="min((-count, language)).language")
        )
    )
    with_predictions = skew_safe_join(
        unlabelled, predictions, "digest", "to_json(row)", "left"
    )
    return texts.filter("language.lang IS NOT NULL").union(
        with_predictions.selectExpr("row", "text", "nvl(guess, language)")
    )


def _text_metrics(common_words: str) -> str:
    """Return SQL for the base counts of ``text`` and its ``by_class`` and ``by_word`` histograms.

    ``by_class`` counts characters per class. ``by_word`` counts each of ``common_words``, then all other words.
    """
    word_counts = f"transform({common_words}, word -> size(hits) - size(array_remove(hits, word)))"
    result = record(
        n_words="bigint(size(said))",
        word_chars=f"{total('characters.by_class')} - characters.by_class[0]",
        n_symbols=f"bigint(size({find_matches('characters.others', _SYMBOL_PATTERN)}))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_repeated_words("said"),
        by_class="characters.by_class",
        by_word=f"array_append({word_counts}, size(said) - size(hits))",
    )
    return let(
        result,
        body="coalesce(text, '')",
        said=words("body"),
        lines=r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
        characters=_count_character_classes("body", "said"),
        hits=_find_word_matches("body", common_words),
    )


def _count_repeated_words(word_array: str) -> str:
    """Return SQL that counts the words in repeated trigrams.

    Sorting integer keys (trigram hash in the high bits, position in the low bits) makes candidate duplicates
    adjacent. Candidate pairs are compared as text, and their trigrams are sorted as text only on a hash collision.
    """

    def trigram_at(position: str) -> str:
        return f"concat_ws(' ', slice({word_array}, {position} + 1, 3))"

    sort_key = f"shiftleft(xxhash64({word_array}[at], seconds[at], third), 32) | at"
    packed_pair = f"IF(shiftright(key ^ next, 32) = 0L, shiftleft(key, 32) | next & {2**32 - 1}, 0L)"
    first_pos = "int(shiftright(pair, 32))"
    second_pos = f"int(pair & {2**32 - 1})"
    is_duplicate = (
        "one.run = get(sorted, at - 1).run OR one.run = get(sorted, at + 1).run"
    )
    confirmed = let(
        f"filter(sorted, (one, at) -> {is_duplicate}).place",
        sorted=f"sort_array(transform(suspects, place -> {record(run=trigram_at('place'), place='place')}))",
    )
    return let(
        total(
            "transform(places, (place, at) -> least(3, get(places, at + 1) - place))"
        ),
        seconds=f"slice({word_array}, 2, size({word_array}))",
        keys=f"sort_array(transform(slice({word_array}, 3, size({word_array})), (third, at) -> {sort_key}))",
        pairs=f"array_remove(zip_with(keys, slice(keys, 2, size(keys)), (key, next) -> {packed_pair}), 0L)",
        suspects=f"array_union(transform(pairs, pair -> {first_pos}), transform(pairs, pair -> {second_pos}))",
        places=f"sort_array(IF(forall(pairs, pair -> {trigram_at(first_pos)} = {trigram_at(second_pos)}), suspects, {confirmed}))",
    )


def _count_character_classes(text: str, word_array: str) -> str:
    """Return SQL for the character counts ``by_class``, plus the last class's characters as the string ``others``.

    Classes are removed one at a time: whitespace by concatenating ``word_array``, the rest by regex.
    """
    remainders = [text, "rest1"]
    bindings = {"rest1": f"array_join({word_array}, '')"}
    for char_class in CHARACTER_CLASSES[1:]:
        bindings[f"rest{len(remainders)}"] = (
            f"regexp_replace({remainders[-1]}, {literal(f'[{char_class}]+')}, '')"
        )
        remainders.append(f"rest{len(remainders)}")
    return let(
        record(
            by_class="transform(lengths, (n, at) -> n - coalesce(get(lengths, at + 1), 0))",
            others=remainders[-1],
        ),
        **bindings,
        lengths=f"transform(array({', '.join(remainders)}), rest -> length(rest))",
    )


def _reference_distributions(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the reference character (``characters``) and word (``uses``) distributions for each ``language``.

    The row with a null ``language`` covers the whole corpus. Character classes use the median frequency across
    texts, which is robust to outliers. Words use the mean, because each word is absent from many texts. The last
    entry of ``uses`` covers all other words.
    """
    passing = metrics.filter("NOT base_failed AND n_words > 0").selectExpr(
        "*", f"{total('by_class')} AS n_chars"
    )
    # Frequencies are integer basis points, so exact medians have little state to merge and means are exact.
    medians = (
        f"median(10000L * by_class[{i}] DIV n_chars)"
        for i in range(len(CHARACTER_CLASSES) + 1)
    )
    means = (
        f"avg(10000L * get(by_word, {i}) DIV n_words)"
        for i in range(rules.n_common_words + 1)
    )
    aggregates = to_aliased_columns(
        n="count(*)",
        characters=f"array({', '.join(medians)})",
        uses=f"array({', '.join(means)})",
    )
    references = (
        passing.rollup("language")
        .agg(*aggregates)
        .filter(f"n >= {rules.min_reference_docs}")
    )
    return references.selectExpr(
        "language", "characters", "array_compact(uses) AS uses"
    )


def _reference_distances(
    corpus_char_freqs: list[float] | None, noise_allowance: float
) -> str:
    """Return SQL for a text's distances from its language's reference, falling back to ``corpus_char_freqs``."""

    def merge_bulk_classes(histogram: str) -> str:
        bulk = total(f"slice({histogram}, 1, {_N_BULK_CLASSES})", "0D")
        return f"concat(array({bulk}), slice({histogram}, {_N_BULK_CLASSES + 1}, {len(CHARACTER_CLASSES)}))"

    language_distance = jensen_shannon("by_class", "characters", noise_allowance)
    corpus_distance = "NULL"
    if corpus_char_freqs:
        corpus_distance = jensen_shannon(
            *map(
                merge_bulk_classes,
                ["by_class", f"array({literal_list(corpus_char_freqs)})"],
            ),
            noise_allowance,
        )
    return record(
        character_distance=f"IF(characters IS NOT NULL, {language_distance}, {corpus_distance})",
        word_distance=when(
            "uses IS NOT NULL", jensen_shannon("by_word", "uses", noise_allowance)
        ),
    )


def jensen_shannon(counts: str, reference: str, noise_allowance: float = 0.0) -> str:
    """Return SQL for the base-2 Jensen-Shannon distance between two histograms, or 1 if ``counts`` are all zero.

    Both histograms are normalized first. A sample of size n drawn from a k-bin reference diverges from it by
    about (k - 1) / (8 n ln 2), so ``noise_allowance`` times that value is subtracted from the divergence.
    """
    kl_template = "IF({0} > 0, {0} * log2(2 * {0} / (p + q)), 0) / 2"
    term = let(
        f"{kl_template.format('p')} + {kl_template.format('q')}",
        p="seen_here / n_seen",
        q="due_here / n_due",
    )
    divergence = total(f"zip_with(seen, due, (seen_here, due_here) -> {term})", "0D")
    noise_correction = (
        f"{literal(noise_allowance / (8 * math.log(2)))} * (size(seen) - 1) / n_seen"
    )
    distance = (
        f"IF(n_seen = 0, 1, sqrt(greatest(0, {divergence} - {noise_correction})))"
    )
    return let(
        distance,
        seen=counts,
        due=reference,
        n_seen=total("seen", "0D"),
        n_due=total("due", "0D"),
    )
