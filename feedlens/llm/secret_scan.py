"""Find credentials in documents using only Spark's built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from feedlens.llm.documents import select_id_and_text
from feedlens.llm.spans import piece_end_offsets
from feedlens.llm.trigrams import (
    MATCH_ALL,
    block_and_bit,
    candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from feedlens.operators.joins import materialise_lookup


class Rule(NamedTuple):
    """A detection rule whose Java regex ``pattern`` must not match the empty string.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. Shorter
    matches are discarded but still consume the text they match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Secret assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the publicly documented formats of some common keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
)

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


def _rule_spans(rule: Rule, rule_index: int) -> Column:
    """Return spans of the rule's leftmost non-overlapping matches, using gap lengths for offsets."""
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    secrets = regexp_extract_all("text", lit(rule.pattern), rule.group)
    gaps = split("text", rule.pattern)
    segment_lengths = array_compact(
        zip_with(gaps, matches, lambda a, b: length(a) + length(b))
    )
    hits = arrays_zip(
        matches.alias("match"),
        secrets.alias("secret"),
        piece_end_offsets(segment_lengths).alias("end"),
    )

    def to_span(hit: Column) -> Column:
        start = hit["end"] - length(hit["match"])
        return struct(start, lit(rule_index), hit["end"], lit(rule.kind))

    valid_hits = F.filter(hits, lambda hit: length(hit["secret"]) >= rule.min_length)
    return transform(valid_hits, to_span).cast(_SPANS_TYPE)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets, sorted by start, then rule.

    A span has the ``start`` and exclusive ``end`` of the full match in code points, the ``rule``
    index and its ``kind``. A rule runs only on the documents selected by its trigram query, or on
    all documents if it has none. ``index`` is a precomputed ``build_trigram_index`` result for
    these documents. If omitted, an index of the required trigrams is built first.

    Null and empty texts have no spans. Texts are never truncated. Rows are processed independently,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    docs, (block, bit) = select_id_and_text(docs), block_and_bit()
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    queries = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, set().union(*(q.trigrams() for q in queries.values()))
            )
        blocks = materialise_lookup(candidate_blocks(index, list(queries.values())))
        docs = docs.select("*", block).join(blocks, "block", "left")

    empty_spans = array().cast(_SPANS_TYPE)

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        has_match = col("text").rlike(rule.pattern)
        if rule in queries:
            candidates = col("candidates")[list(queries).index(rule)]
            has_match = when(candidates.bitwiseAND(bit) != 0, has_match)
        return when(has_match, _rule_spans(rule, rule_index)).otherwise(empty_spans)

    spans = concat(
        empty_spans,
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    return docs.select("doc_id", sort_array(spans).alias("spans"))
