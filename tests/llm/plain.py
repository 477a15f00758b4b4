"""Slow, pure-Python reference implementations used to verify the Spark text operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from operator import mul
from statistics import mean, median
from types import SimpleNamespace

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def compute_similarity_groups(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component and link count by comparing all pairs."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component, n_links = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for left_id, right_id in combinations(shingle_sets, 2):
        n_common = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_common and 100 * n_common >= percent * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_common
        ):
            n_links.update([left_id, right_id])
            low, high = sorted([component[left_id], component[right_id]])
            if low != high:
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id], n_links[doc_id])
        for doc_id in shingle_sets
    }


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of well-formed emails, IP addresses, card numbers and phone numbers, ordered by start and kind."""
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_well_formed(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_well_formed(kind: str, span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)]
    if kind == "ip":
        return all(float(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def compute_quality_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def jensen_shannon(left: list[float], right: list[float]) -> float:
    def entropy(probs: list[float]) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = ([count / sum(counts) for count in counts] for counts in (left, right))
    return math.sqrt(
        max(
            0,
            entropy([(a + b) / 2 for a, b in zip(p, q)])
            - (entropy(p) + entropy(q)) / 2,
        )
    )


def compute_source_targets(
    sizes: dict, weights: dict, budget_fraction: float = 1.0, cap: int = 3
) -> dict:
    """Return each source's target size, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = budget_fraction * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        uncapped = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: cap * sizes[source]
            for source, target in uncapped.items()
            if target > cap * sizes[source]
        }
        if not newly_capped:
            return capped | uncapped
        capped |= newly_capped


def find_hard_negatives(
    rows: list[tuple],
    is_anchor,
    n_positives: int = 5,
    n_negatives: int = 5,
    percents: tuple = (80, 100),
) -> list[tuple]:
    """Mine triplets from ``(id, vector, label)`` rows by scoring every row against every anchor."""
    valid_vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id in filter(is_anchor, valid_vectors):
        anchor, anchor_label = valid_vectors[anchor_id]
        candidates = [
            (sum(map(mul, anchor, v)), i, label)
            for i, (v, label) in valid_vectors.items()
            if i != anchor_id
        ]
        candidates.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for positive_score, positive_id, _ in [
            candidate for candidate in candidates if candidate[2] == anchor_label
        ][:n_positives]:
            low, high = (percent * positive_score for percent in percents)
            hard_negatives = [
                (i, score)
                for score, i, label in candidates
                if label != anchor_label and low <= 100 * score <= high
            ]
            ranked = enumerate(hard_negatives[:n_negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, i, positive_score, score)
                for rank, (i, score) in ranked
            ]
    return sorted(triplets)


def conversations(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group ``(id, turn, role, text)`` rows into an ordered list of ``(role, text)`` pairs per conversation."""
    turns_by_conv_id = defaultdict(list)
    sortable_turns = (
        (c, n is not None, n or 0, role or "", text or "")
        for c, n, role, text in turns
        if c is not None
    )
    for conv_id, _, _, role, text in sorted(sortable_turns):
        turns_by_conv_id[conv_id].append((role, text))
    return dict(turns_by_conv_id)


def build_trie_nodes(turns_by_conv_id: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build the prefix trie by inserting each conversation from the root, and return one row per node."""
    nodes = (
        [
            SimpleNamespace(
                parent=None, depth=0, size=0, members=[], ends=[], children={}
            )
        ]
        if turns_by_conv_id
        else []
    )
    for conv_id, turns in sorted(turns_by_conv_id.items()):
        node = nodes[0]
        node.members.append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if turn not in node.children:
                size = len(turn[1].encode())
                nodes.append(
                    SimpleNamespace(
                        parent=node,
                        depth=depth,
                        size=size,
                        members=[],
                        ends=[],
                        children={},
                    )
                )
                node.children[turn] = nodes[-1]
            node = node.children[turn]
            node.members.append(conv_id)
        node.ends.append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        node.n_leaves = sum(child.n_leaves for child in node.children.values()) or 1
        node.saved = (len(node.members) - 1) * node.size + sum(
            child.saved for child in node.children.values()
        )
        position = (node.members[0], node.depth, node.parent and node.parent.members[0])
        digest = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
        rows.append(
            (
                *position,
                len(node.members),
                len(node.children),
                node.n_leaves,
                node.saved,
                digest,
            )
        )
    return sorted(rows)


def fit_kneser_ney(texts: list[str], order: int):
    """Fit an in-memory Kneser-Ney model on ``texts`` and return a function that scores a text in bits per character."""

    def extract_ngrams(text: str) -> list[str]:
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        n1, n2 = (list(ngram_counts.values()).count(frequency) for frequency in (1, 2))
        discount = min(0.9, max(0.1, n1 / max(1, n1 + 2 * n2)))
        return (
            max(0, ngram_counts[ngram] - discount)
            + discount * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return lambda text: mean(
        -math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    )


def compute_quality_distances(rows: list[tuple[str, str]]) -> list[tuple[float, float]]:
    """Return each text's character and word distance from its language profile. Assumes all texts pass the base rules."""

    def count_char_classes(text: str) -> list[int]:
        predicates = [
            str.islower,
            str.isspace,
            lambda _: False,
            str.isupper,
            str.isdigit,
            ".,;:?'\"()-".__contains__,
        ]
        counts = [sum(map(predicate, text)) for predicate in predicates]
        return [*counts, len(text) - sum(counts)]

    def normalize_words(text: str) -> list[str]:
        return [word.strip(".,;:!?'\"()").lower() for word in words(text)]

    def count_words(text: str, top_words: list[str]) -> list[int]:
        counts = list(map(normalize_words(text).count, top_words))
        return [*counts, len(words(text)) - sum(counts)]

    def compute_distance(
        counts: list[int], lang_counts: list[list[int]], agg_func
    ) -> float:
        reference = list(
            map(
                agg_func,
                zip(
                    *(
                        [10_000 * n // sum(doc_counts) for n in doc_counts]
                        for doc_counts in lang_counts
                    )
                ),
            )
        )
        sampling_noise = 2 * (len(counts) - 1) / (8 * math.log(2) * sum(counts))
        return math.sqrt(
            max(0, jensen_shannon(counts, reference) ** 2 - sampling_noise)
        )

    distances = []
    for text, lang in rows:
        lang_docs = [doc for doc, doc_lang in rows if doc_lang == lang]
        doc_freq = Counter(
            word for doc in lang_docs for word in set(normalize_words(doc))
        )
        top_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:16]
        word_distance = compute_distance(
            count_words(text, top_words),
            [count_words(doc, top_words) for doc in lang_docs],
            mean,
        )
        distances.append(
            (
                compute_distance(
                    count_char_classes(text),
                    list(map(count_char_classes, lang_docs)),
                    median,
                ),
                word_distance,
            )
        )
    return distances


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences needed to pack ``lengths``, using dynamic programming over subsets."""
    best = [(0, capacity)]
    for mask in range(1, 2 ** len(lengths)):
        prev_states = (
            (*best[mask ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if mask >> i & 1
        )
        best.append(
            min(
                (
                    (n, used + last_length)
                    if used + last_length <= capacity
                    else (n + 1, last_length)
                )
                for n, used, last_length in prev_states
            )
        )
    return best[-1][0]
