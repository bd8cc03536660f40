"""Naive pure-Python reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list, width: int) -> list[tuple]:
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def compute_rule_statistics(text: str | None) -> tuple[int, ...]:
    """Return the text's statistics in ``STATISTICS`` order."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def shingles(text: str | None, width: int = 5) -> frozenset[tuple]:
    tokens = words(ascii_lower(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def find_similar_pairs(
    token_sets: list[set], threshold: float
) -> list[tuple[int, int]]:
    """Return all (earlier, later) index pairs with Jaccard similarity of at least ``threshold``."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    postings, pairs = defaultdict(list), []
    for later, tokens in enumerate(token_sets):
        overlaps = Counter(earlier for token in tokens for earlier in postings[token])
        for earlier, overlap in overlaps.items():
            if overlap * denominator >= numerator * (
                len(tokens) + len(token_sets[earlier]) - overlap
            ):
                pairs.append((earlier, later))
        for token in tokens:
            postings[token].append(later)
    return pairs


def find_near_duplicate_groups(
    texts: dict[int, str | None], threshold: float = 0.75, width: int = 5
) -> list[tuple[int, int, int]]:
    """Group near duplicates with union-find and return (doc_id, n_shingles, component_id) rows."""
    doc_ids = sorted(texts)
    shingle_sets = [shingles(texts[doc_id], width) for doc_id in doc_ids]
    parents = list(range(len(doc_ids)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for pair in find_similar_pairs(shingle_sets, threshold):
        low, high = sorted(map(find_root, pair))
        parents[high] = low
    return [
        (doc_id, len(shingle_sets[i]), doc_ids[find_root(i)])
        for i, doc_id in enumerate(doc_ids)
    ]


def deduplicate_lines(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, str | None, list[int]]]:
    """Drop lines similar to an earlier line and return (doc_id, text, removed line indices) rows."""
    lines = {doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)}
    line_keys = [
        (doc_id, i)
        for doc_id, doc_lines in lines.items()
        for i in range(len(doc_lines))
    ]
    token_sets = [set(words(ascii_lower(lines[doc_id][i]))) for doc_id, i in line_keys]
    duplicate_keys = {
        line_keys[later] for _, later in find_similar_pairs(token_sets, threshold)
    }
    rows = []
    for doc_id, doc_lines in lines.items():
        text = "\n".join(
            line
            for i, line in enumerate(doc_lines)
            if (doc_id, i) not in duplicate_keys
        )
        removed = [i for i in range(len(doc_lines)) if (doc_id, i) in duplicate_keys]
        rows.append((doc_id, None if texts[doc_id] is None else text, removed))
    return rows


def normalised(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def index_benchmark_windows(
    items: list[tuple], min_words: int = 10, coverage: float = 1.0
) -> dict:
    """Build an inverted index of benchmark n-grams: width -> n-gram -> item IDs."""
    index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        if tokens := normalised(text):
            width = min(min_words, ceil(Fraction(str(coverage)) * len(tokens)))
            for ngram in windows(tokens, width):
                index[width][ngram].add(item_id)
    return index


def find_benchmark_hits(text: str | None, index: dict) -> tuple[int, int, list[str]]:
    """Match the text against the benchmark index and return (n_words, n_hit, item_ids)."""
    tokens = normalised(text)
    hit_positions = set()
    item_ids = set()
    for width, postings in index.items():
        for start, ngram in enumerate(windows(tokens, width)):
            if ngram in postings:
                hit_positions.update(range(start, start + width))
                item_ids.update(postings[ngram])
    return (
        len(tokens),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each detected secret, sorted by start offset."""
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
