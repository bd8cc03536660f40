"""Group near-duplicate documents using an exact Jaccard join with adaptive prefix filtering.

See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles sorted by ascending
frequency, similar sets share at least m of their first ``size - minimum overlap + m`` tokens. A
longer prefix scans more postings but leaves fewer candidates to verify, so each document picks the
m with the lowest estimated cost. A pair needs as many prefix matches as the smaller m of the two.

Grouping needs no edges between documents that are already connected, so the join has two passes.
The first compares each posting only with the leaders of its posting list, which merges large
near-duplicate clusters at linear cost. The second compares the pairs still in different groups.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from feedlens.llm.arrays import counts_to_offsets, to_list_array
from feedlens.llm.documents import select_id_and_text, deduplicate_by_id
from feedlens.llm.postings import Jaccard
from feedlens.llm.shingles import ShingleCounts
from feedlens.llm.stages import Store, scratch_tables, materialise
from feedlens.operators.components import connected_components
from feedlens.operators.joins import materialise_lookup

# Verifying this many shingles costs about as much as joining and counting one posting.
_SHINGLES_PER_POSTING = 16
_SHORT_LIST_LENGTH = 16

_SETS_SCHEMA = "doc_id long, size long, matches long, prefix_length long, digest binary, shared array<long>"


def choose_prefix_matches(
    frequencies: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    jaccard: Jaccard,
    max_matches: int,
) -> np.ndarray:
    """Choose the cheapest number of required prefix matches per set, from 1 to ``max_matches``.

    ``frequencies`` holds the frequencies of the shared shingles, ascending within each set's
    ``bounds``. A prefix that scans p postings has at most p / m candidates with m matches to
    verify. The estimate covers only the part of the prefix that passes the positional filter
    against a set of equal size.
    """
    match_counts = np.minimum(
        np.arange(1, max_matches + 1), jaccard.least_overlap(sizes)[:, None]
    )
    starts = bounds[:-1, None]
    cumulative_postings = counts_to_offsets(frequencies - 1)
    ends = (bounds[1:] - jaccard.overlap_with_equal(sizes))[:, None] + match_counts
    n_postings = (
        1 + cumulative_postings[np.maximum(ends, starts)] - cumulative_postings[starts]
    )
    costs = (
        n_postings + n_postings / match_counts * sizes[:, None] / _SHINGLES_PER_POSTING
    )
    return costs.argmin(axis=1) + 1


def _order_sets_by_frequency(
    jaccard: Jaccard,
    max_matches: int,
    docs: pa.Table,
    holders: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
) -> pa.Table:
    """Sort each document's shared shingles rarest first, dropping documents with too few to match.

    Shingles unique to a document sort first. They cannot match, so only their count is kept.
    """
    doc_ids = docs["doc_id"].to_numpy()
    sizes = docs["n_shingles"].to_numpy()
    rows = pd.Index(doc_ids).get_indexer(holders)
    n_shared = np.bincount(rows, minlength=len(doc_ids))
    can_match = n_shared >= jaccard.least_overlap(sizes)
    indices = np.flatnonzero(can_match[rows])
    indices = indices[
        np.lexsort((tokens[indices], frequencies[indices], rows[indices]))
    ]
    doc_ids = doc_ids[can_match]
    sizes = sizes[can_match]
    n_shared = n_shared[can_match]
    tokens, bounds = tokens[indices], counts_to_offsets(n_shared)

    matches = choose_prefix_matches(
        frequencies[indices], bounds, sizes, jaccard, max_matches
    )
    digests = [
        xxhash.xxh3_128_digest(tokens[start:end]) for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "matches": matches,
            "prefix_length": n_shared - jaccard.least_overlap(sizes) + matches,
            "digest": pa.array(digests, pa.binary(), mask=n_shared < sizes),
            "shared": to_list_array(tokens, bounds),
        }
    )


def _find_duplicate_sets(sets: DataFrame, store: Store) -> DataFrame:
    """Map each duplicate's ``doc_id`` to its ``original``, the smallest id with the same set."""
    digests = sets.where("digest IS NOT NULL").select("digest", "doc_id")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return (
        digests.join(store(originals), "digest")
        .where("doc_id != original")
        .drop("digest")
    )


def _extract_prefixes(sets: DataFrame) -> DataFrame:
    prefix = F.slice("shared", 1, col("prefix_length").cast("int"))
    n_unique = col("size") - size("shared")
    return sets.select(
        "doc_id", "size", "matches", n_unique.alias("skip"), prefix.alias("prefix")
    )


def _build_postings(prefixes: DataFrame, name: str, *extra_cols: str) -> DataFrame:
    """Explode prefixes to one row per ``token``, with position and document in struct ``name``."""
    position = (col("skip") + col("pos")).alias("position")
    posting = struct(position, "doc_id", "size", "matches", *extra_cols)
    tokens = prefixes.select("*", posexplode("prefix").alias("pos", "token"))
    return tokens.select("token", posting.alias(name))


def _overlap_upper_bound(posting: Column, matches: Column) -> Column:
    """Return the maximum overlap if this posting is among the first ``matches`` common tokens."""
    return least(posting["size"], posting["size"] - posting["position"] + matches - 1)


def _links(meetings: DataFrame, sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the similar document pairs among those with enough ``one``/``other`` posting matches."""
    left, right = col("one"), col("other")
    min_matches = least(left["matches"], right["matches"])
    max_overlap = least(
        _overlap_upper_bound(left, min_matches),
        _overlap_upper_bound(right, min_matches),
    )
    candidates = (
        meetings.where(jaccard.reached(max_overlap, left["size"], right["size"]))
        .groupBy(
            least(left["doc_id"], right["doc_id"]).alias("low"),
            greatest(left["doc_id"], right["doc_id"]).alias("high"),
        )
        .agg((count("*") >= F.min(min_matches)).alias("enough"))
        .where("enough")
    )
    for side in ("low", "high"):
        side_sets = sets.select("doc_id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        candidates = candidates.join(side_sets, side)
    overlap = size(array_intersect("low_shared", "high_shared")).cast("bigint")
    # The explode blocks predicate pushdown, which would compute the overlap a second time.
    with_overlap = candidates.withColumn("overlap", explode(array(overlap)))
    is_similar = jaccard.reached(col("overlap"), col("low_size"), col("high_size"))
    similarity = "overlap / (low_size + high_size - overlap) AS similarity"
    return with_overlap.where(is_similar).selectExpr("high", "low", similarity)


def _join_list_leaders(prefixes: DataFrame, store: Store) -> DataFrame:
    """Join each posting to the leaders (representatives) of its posting list.

    One leader is the set with the fewest rarer shingles, most likely the source of the others.
    Longer lists also get a pseudo-random leader, in case the first matches none of the other sets.
    """
    postings = _build_postings(prefixes, "one")
    list_length = count("*")
    random_leader = when(
        list_length > _SHORT_LIST_LENGTH, min_by("one", xxhash64("one.doc_id"))
    )
    leaders = array_distinct(array_compact(array(F.min("one"), random_leader)))
    leaders_by_token = postings.groupBy("token").agg(
        when(list_length > 1, leaders).alias("leaders")
    )
    leader_postings = store(
        leaders_by_token.select("token", explode("leaders").alias("other"))
    )
    return postings.join(leader_postings, "token").where("one.doc_id != other.doc_id")


def _join_across_groups(
    prefixes: DataFrame, jaccard: Jaccard, store: Store
) -> DataFrame:
    """Self-join postings on token, returning each pair that differs in ``group`` once.

    At least one side of a pair is outside the leader's group, so only those postings probe the
    list, and only if their maximum overlap meets the threshold for the list's smallest set.
    """
    postings = _build_postings(prefixes, "one", "group")
    list_stats = postings.groupBy("token").agg(
        F.min("one")["group"].alias("main_group"),
        F.min("one.size").alias("least_size"),
        (F.min("one.group") < F.max("one.group")).alias("mixed"),
    )
    mixed_postings = store(postings.join(store(list_stats.where("mixed")), "token"))
    posting = col("one")
    can_match = jaccard.reached(
        _overlap_upper_bound(posting, posting["matches"]),
        posting["size"],
        col("least_size"),
    )
    return (
        mixed_postings.where((posting["group"] != col("main_group")) & can_match)
        .join(mixed_postings.select("token", posting.alias("other")), "token")
        .where("other.group = main_group OR other.group < one.group")
    )


def _with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    joined = rows.join(groups.toDF(key, "group"), key, "left")
    return joined.withColumn("group", coalesce("group", key))


class _PrefixIndex:
    """Holds all set ``sizes``, candidate ``sets``, exact duplicates (``copies``) and ``prefixes``."""

    def __init__(
        self,
        docs: DataFrame,
        jaccard: Jaccard,
        width: int,
        max_matches: int,
        store: Store,
    ):
        if width < 1 or max_matches < 1:
            raise ValueError("width and max_matches must be at least 1")
        counts = ShingleCounts(
            deduplicate_by_id(select_id_and_text(docs)), width, store
        )
        self.sizes = counts.sizes
        self.sets = store(
            counts.summarise(
                partial(_order_sets_by_frequency, jaccard, max_matches), _SETS_SCHEMA
            )
        )
        self.copies = store(_find_duplicate_sets(self.sets, store))
        self.prefixes = store(
            _extract_prefixes(self.sets).join(self.copies, "doc_id", "anti")
        )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, max_matches: int = 8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest id.

    Each document is represented by its distinct shingles of ``width`` words, split on ASCII
    whitespace with A to Z lower-cased. A shorter text is a single shingle. Two documents share an
    edge if their Jaccard similarity is at least ``threshold``. Groups are the connected components.

    Null and blank texts have no shingles and form singleton groups. Texts are never truncated.
    Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id never match
    and have a null group. Other columns are ignored, and empty input returns an empty result.
    """
    jaccard = Jaccard(threshold)
    with scratch_tables(docs.sparkSession) as store:
        index = _PrefixIndex(docs, jaccard, width, max_matches, store)

        def find_edges(meetings: DataFrame) -> DataFrame:
            return store(_links(meetings, index.sets, jaccard).drop("similarity"))

        groups = connected_components(
            find_edges(_join_list_leaders(index.prefixes, store))
        )
        grouped_prefixes = _with_group(index.prefixes, groups, "doc_id")
        cross_group_edges = find_edges(
            _join_across_groups(grouped_prefixes, jaccard, store)
        )
        if not cross_group_edges.isEmpty():
            groups = connected_components(groups.union(cross_group_edges))

        members = index.sizes.join(index.copies, "doc_id", "left")
        members = members.withColumn("original", coalesce("original", "doc_id"))
        grouped = _with_group(members, groups, "original")
        return materialise(
            grouped.select("doc_id", "n_shingles", col("group").alias("component_id"))
        )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, max_matches: int = 8
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, a smaller ``other_id`` and ``similarity``.

    Documents with identical sets are each paired with the smallest id among them, which represents
    them in all other pairs. A cluster of n near duplicates can still produce n^2 / 2 pairs, so
    prefer ``near_duplicate_groups`` where possible. Similarity and edge cases follow its rules.
    """
    jaccard = Jaccard(threshold)
    with scratch_tables(docs.sparkSession) as store:
        index = _PrefixIndex(docs, jaccard, width, max_matches, store)
        singletons = index.prefixes.withColumn("group", col("doc_id"))
        edges = _links(
            _join_across_groups(singletons, jaccard, store), index.sets, jaccard
        )
        pairs = edges.union(index.copies.withColumn("similarity", lit(1.0)))
        return materialise(pairs.toDF("doc_id", "other_id", "similarity"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``.

    All columns are preserved, and rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(
        materialise_lookup(duplicate_ids), "doc_id", "anti"
    )
