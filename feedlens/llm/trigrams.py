"""Build an inverted trigram index and compile regular expressions into Boolean queries on it.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). The index holds lowercased
printable ASCII trigrams, so a query returns a superset of the matching documents.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    when,
)

from feedlens.llm.documents import select_id_and_text

# Size limits for expanding a subpattern into the exact set of strings it matches.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64

# Java syntax that Python parses differently: nested or intersected classes, Unicode case flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*[uU]")


class Query(NamedTuple):
    """The AND of ``parts`` if ``needs_all``, otherwise the OR. Parts are trigrams or subqueries."""

    needs_all: bool
    parts: frozenset

    def fold(self, leaf_fn: Callable, and_fn: Callable, or_fn: Callable):
        """Evaluate the query, which must not be ``MATCH_ALL``."""
        values = (
            (
                leaf_fn(part)
                if isinstance(part, str)
                else part.fold(leaf_fn, and_fn, or_fn)
            )
            for part in sorted(self.parts, key=str)
        )
        return reduce(and_fn if self.needs_all else or_fn, values)

    def trigrams(self) -> set[str]:
        return (
            self.fold(lambda trigram: {trigram}, set.union, set.union)
            if self.parts
            else set()
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else Query(True, parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else Query(False, parts)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    }
    return _any_of(
        Query(True, required)
        for required in trigram_sets
        if not any(other < required for other in trigram_sets)
    )


def _expand_char_class(members: Sequence[tuple]) -> set[str] | Query:
    if any(op not in (syntax.LITERAL, syntax.RANGE) for op, _ in members):
        return MATCH_ALL
    ranges = [value if op is syntax.RANGE else (value, value) for op, value in members]
    if any(first < 0x20 or last > 0x7E for first, last in ranges):
        return MATCH_ALL
    chars = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyse_parts(pattern: Iterable[tuple]) -> Iterable[set[str] | Query]:
    """Yield each subpattern's exact match set in order, falling back to a query it implies."""
    for op, value in pattern:
        if op is syntax.LITERAL:
            yield _expand_char_class([(op, value)])
        elif op is syntax.IN:
            yield _expand_char_class(value)
        elif op is syntax.SUBPATTERN:
            yield from _analyse_parts(value[-1])
        elif op is syntax.BRANCH:
            branches = [_analyse(branch) for branch in value[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            yield (
                set.union(*branches) if all_exact else _any_of(map(_as_query, branches))
            )
        elif op in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_repeats, max_repeats, subpattern = value
            for _ in range(min(min_repeats, 3)):
                yield from _analyse_parts(subpattern)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(
                optional_part := _analyse(subpattern), set
            ):
                yield optional_part | {""}
            elif max_repeats > min(min_repeats, 3):
                yield MATCH_ALL
        elif op not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield MATCH_ALL


def _analyse(pattern: Iterable[tuple]) -> set[str] | Query:
    exact_strings, conjuncts = {""}, []
    for part in _analyse_parts(pattern):
        if isinstance(part, Query):
            conjuncts += [exact_strings, part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    Patterns run on Java's regex engine. Any that Python cannot parse the same way get ``MATCH_ALL``.
    """
    try:
        parsed = () if _JAVA_ONLY_SYNTAX.search(pattern) else syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyse(parsed))


def block_and_bit() -> tuple[Column, Column]:
    """Return the 64-id block containing ``doc_id`` and its bitmask. A null id is treated as 0."""
    block = shiftright(coalesce("doc_id", lit(0)), 6).alias("block")
    return block, expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[str] | None = None
) -> DataFrame:
    """Build the postings for ``docs``: a document bitmap (``bits``) per ``trigram`` and ``block``.

    A full index can be written once and reused for any later rule. For a single scan, pass
    ``trigram_filter`` to index only the trigrams that its queries reference.
    """
    trigram_pattern = r"[\x20-\x7E]{3}"
    if trigram_filter is not None:
        branches = (
            re.escape(first_char)
            + "(?:"
            + "|".join(re.escape(trigram[1:]) for trigram in group)
            + ")"
            for first_char, group in groupby(
                sorted(trigram_filter), lambda trigram: trigram[0]
            )
        )
        trigram_pattern = "|".join(branches) or "(?!)"
    trigrams = array_distinct(
        regexp_extract_all(lower("text"), lit(f"(?=({trigram_pattern}))"))
    )
    block, bit = block_and_bit()
    postings = select_id_and_text(docs).select(
        explode(trigrams).alias("trigram"), "doc_id"
    )
    return postings.groupBy("trigram", block).agg(bit_or(bit).alias("bits"))


def candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` containing a candidate, with one ``candidates`` bitmap per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    column_names = {trigram: f"bits_{i}" for i, trigram in enumerate(trigrams)}
    trigram_bitmaps = (
        bit_or(when(col("trigram") == trigram, col("bits")).otherwise(0)).alias(name)
        for trigram, name in column_names.items()
    )
    query_bitmaps = (
        query.fold(
            lambda trigram: col(column_names[trigram]),
            lambda left, right: left.bitwiseAND(right),
            lambda left, right: left.bitwiseOR(right),
        )
        for query in queries
    )
    return (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(*trigram_bitmaps)
        .select("block", array(*query_bitmaps).alias("candidates"))
        .filter(exists("candidates", lambda bits: bits != 0))
    )
