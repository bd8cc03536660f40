"""Detect and remove passages of training documents that overlap with benchmark items."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, collect_list, lit, sha2
from pyspark.sql.pandas.types import from_arrow_type

from feedlens.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from feedlens.llm.automaton import SuffixAutomaton
from feedlens.llm.documents import private_name, with_text
from feedlens.llm.stages import materialise
from feedlens.llm.words import NOT_ALPHANUMERIC, Words, text_slices

# Replaces each removed passage so that the surrounding words cannot form a new match.
REMOVAL_MARKER = "\N{HORIZONTAL ELLIPSIS}"

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "cleaned": pa.binary(),
    }
)

Item = tuple[str | None, str]
Span = tuple[int, int]


def _normalise_words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, words: Words, row: int, spans: list[Span]) -> bytes:
    first_word = words.bounds[row]
    base = words.text_bounds[row]
    byte_ranges = (
        (words.starts[first_word + a] - base, words.ends[first_word + b - 1] - base)
        for a, b in spans
    )
    offsets = [0, *chain.from_iterable(byte_ranges), len(text)]
    return REMOVAL_MARKER.encode().join(
        text[a:b] for a, b in zip(offsets[0::2], offsets[1::2])
    )


class _Matcher:
    """Matches text against one benchmark shard using a suffix automaton."""

    def __init__(self, items: list[Item], min_words: int, item_coverage: float):
        self.item_ids = [item_id for item_id, _ in items]
        words = _normalise_words(pa.array([text for _, text in items], pa.string()))
        tokens, hashes = pd.factorize(words.hashes())
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        widths = [
            min(min_words, ceil(round(item_coverage * n, 9)))
            for n in words.counts.tolist()
        ]
        self.vocabulary = pd.Index(hashes)
        self.automaton = SuffixAutomaton(sequences, widths)
        self.least_width = min(filter(None, widths), default=1)

    def _runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) for each run of benchmark words long enough to match.

        Out-of-vocabulary words reset the automaton, so only these runs need to be scanned.
        """
        bounds = counts_to_offsets(words.counts + 1)
        tokens = np.full(bounds[-1], -1)
        tokens[concat_ranges(bounds[:-1], words.counts)] = self.vocabulary.get_indexer(
            words.hashes()
        )
        starts, ends = (
            np.flatnonzero(np.diff(tokens >= 0, prepend=False)).reshape(-1, 2).T
        )
        rows = parent_indices(bounds)[starts]
        runs = np.stack([rows, starts - bounds[rows], starts, ends], axis=1)
        for row, word_offset, start, end in runs[
            ends - starts >= self.least_width
        ].tolist():
            yield row, word_offset, tokens[start:end].tolist()

    def _findings(
        self, texts: pa.Array, prior_findings: list[list[dict] | None]
    ) -> Iterator[dict]:
        words = _normalise_words(texts)
        spans = [[] for _ in prior_findings]
        windows = [set() for _ in prior_findings]
        longest_match = [0] * len(prior_findings)
        for row, word_offset, tokens in self._runs(words):
            for end, width, state, match_length in self.automaton.find(tokens):
                spans[row].append((word_offset + end - width, word_offset + end))
                windows[row].add((state, width))
                longest_match[row] = max(longest_match[row], match_length)

        for row, n_words in enumerate(words.counts.tolist()):
            item_indices = (
                self.automaton.windows[state][width] for state, width in windows[row]
            )
            item_ids = {
                self.item_ids[index] for index in chain.from_iterable(item_indices)
            }
            for prior in prior_findings[row] or ():
                item_ids.update(prior["item_ids"])
                spans[row] += [
                    (span["start"], span["end"]) for span in prior["hit_spans"]
                ]
                longest_match[row] = max(longest_match[row], prior["longest_match"])
            hits = _merge_spans(spans[row])
            yield {
                "n_words": n_words,
                "longest_match": longest_match[row],
                "item_ids": sorted(item_ids - {None}),
                "hit_spans": hits,
                "cleaned": (
                    _remove_spans(bytes(texts[row].as_buffer()), words, row, hits)
                    if hits
                    else None
                ),
            }

    def findings(self, prior_findings: Column) -> Column:
        """Match ``text`` against this shard and merge in the ``prior_findings`` array."""

        @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
        def scan(texts: pa.Array, prior: pa.Array) -> pa.Array:
            slices = text_slices(texts)
            results = (
                self._findings(texts[chunk], prior[chunk].to_pylist())
                for chunk in slices
            )
            return pa.concat_arrays(
                [pa.array(rows, _FINDINGS_TYPE) for rows in results]
            )

        # Spark would inline a deterministic UDF into downstream filters and evaluate it twice.
        return scan.asNondeterministic()(col("text").cast("string"), prior_findings)


def _shard_benchmark(benchmark: DataFrame, shard_chars: int) -> Iterator[list[Item]]:
    """Yield one or more shards of at most ``shard_chars``. An oversized item gets its own shard."""
    items = benchmark.where("text IS NOT NULL").select(
        col("item_id").cast("string"), "text"
    )
    shard, size = [], 0
    for item_id, text in items.toLocalIterator():
        if shard and size + len(text) > shard_chars:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += len(text) + 1
    yield shard


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    shard_chars: int = 2**21,
) -> DataFrame:
    """Remove every passage that matches a ``benchmark`` item (item_id, text) from the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    A passage matches if it has ``min_words`` consecutive words of an item, or ``item_coverage`` of
    all the item's words. It is replaced by ``REMOVAL_MARKER``, and ``n_chars`` is updated. The
    result adds ``n_words`` and ``n_hit`` (counted before removal), ``hit_spans`` (word offsets, end
    exclusive), ``longest_match``, ``item_ids`` (sorted strings) and ``kept``, which is false if
    more than ``max_hit_share`` of the words matched. Existing columns with these names are
    overwritten; other columns pass through.

    Each task holds the automaton for ``shard_chars`` benchmark characters, at about 80 bytes per
    character. A larger benchmark needs one extra scan per additional shard and one shuffle.
    Sharding does not affect the result.

    Null and empty texts have no words, in both documents and items. Texts are never truncated.
    Document rows are processed independently, including duplicates and rows with a null id. Item
    ids are deduplicated and nulls are omitted. An empty benchmark leaves the texts unchanged, and
    empty input returns an empty result.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "A passage needs at least one word, and a coverage above 0 and up to 1"
        )
    key_col, prior_col, findings_col = map(private_name, ("key", "earlier", "found"))
    text_hash = sha2(col("text").cast("string"), 256)
    null_findings = lit(None).cast(from_arrow_type(pa.list_(_FINDINGS_TYPE)))

    shards = _shard_benchmark(benchmark, shard_chars)
    shard_results = []
    matcher = _Matcher(next(shards), min_words, item_coverage)
    for shard in shards:
        findings = matcher.findings(null_findings).alias(findings_col)
        matched = docs.select(text_hash.alias(key_col), findings).where(
            f"size({findings_col}.hit_spans) > 0"
        )
        shard_results.append(
            materialise(
                matched.withColumn(
                    findings_col, col(findings_col).dropFields("cleaned")
                ).distinct()
            )
        )
        matcher = _Matcher(shard, min_words, item_coverage)
    if shard_results:
        findings_by_text = reduce(DataFrame.union, shard_results).groupBy(key_col)
        findings_by_text = findings_by_text.agg(
            collect_list(findings_col).alias(prior_col)
        )
        docs = docs.join(findings_by_text, text_hash == col(key_col), "left")

    scanned = docs.withColumn(
        findings_col,
        matcher.findings(col(prior_col) if shard_results else null_findings),
    )
    fields = {
        name: col(findings_col)[name]
        for name in _FINDINGS_TYPE.names
        if name != "cleaned"
    }
    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        fields["hit_spans"], zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    derived_columns = {
        "n_hit": n_hit,
        "kept": n_hit <= max_hit_share * fields["n_words"],
    }
    cleaned = with_text(scanned, col(findings_col)["cleaned"].cast("string"))
    return cleaned.withColumns(fields | derived_columns).drop(
        key_col, prior_col, findings_col
    )
