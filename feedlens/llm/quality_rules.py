"""Screen documents by text statistics, using two fixed rules followed by an isolation forest."""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr, greatest, lit

from feedlens.llm.arrays import (
    mix64,
    parent_indices,
    concat_ranges,
    sort_and_flag_duplicates,
    segmented_sum,
)
from feedlens.llm.documents import select_id_and_text
from feedlens.llm.isolation import IsolationForest
from feedlens.llm.labelled import clean_quality_labels, sample_training_rows
from feedlens.llm.stages import scratch_tables, materialise
from feedlens.llm.words import (
    WHITE_SPACE,
    Words,
    byte_membership_mask,
    split_batches_by_size,
    span_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Maps each character-count statistic to the leading UTF-8 bytes of the characters it counts.
_COUNTED_BYTES = {
    "word_chars": set(range(256)) - set(WHITE_SPACE) - set(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = ["n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words"]

# Forest features as (numerator, denominator). Ratios keep length alone from looking anomalous.
_RATIOS = [
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_punctuation", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
]
_SCORE_STEPS = 1000


def _line_counts(words: Words) -> list[np.ndarray]:
    """Count each text's non-blank lines, and those that duplicate an earlier line."""
    line_offsets = words.line_bounds()
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_offsets)))
    hashes = span_hashes(
        words.data, line_offsets[non_blank], line_offsets[non_blank + 1]
    )
    offsets = np.searchsorted(line_offsets[non_blank], words.text_bounds)
    return [
        np.diff(offsets),
        segmented_sum(sort_and_flag_duplicates(hashes, offsets), offsets),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles, offsets = words.shingles(REPEAT_WINDOW)
    is_duplicate = pd.Index(shingles + mix64(parent_indices(offsets))).duplicated(
        keep=False
    )
    starts = concat_ranges(words.bounds[:-1], np.diff(offsets))[is_duplicate]
    covered = np.zeros(len(words.starts), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segmented_sum(covered, words.bounds)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS`` and a ``base_failed`` flag for the fixed rules.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in any three-word shingle that occurs more than once.
    The fixed rules require at least 50 words, with at most half of them in repeated shingles.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = Words(batch["text"])
            masks = (
                byte_membership_mask(words.data, byte_set)
                for byte_set in _COUNTED_BYTES.values()
            )
            char_counts = [segmented_sum(mask, words.text_bounds) for mask in masks]
            columns = [
                words.counts,
                *char_counts,
                *_line_counts(words),
                _count_repeated_words(words),
            ]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *STATISTICS])

    schema = ", ".join(f"{name} long" for name in ["doc_id", *STATISTICS])
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        select_id_and_text(docs)
        .mapInArrow(compute_statistics, schema)
        .withColumn("base_failed", failed)
    )


def _feature_vector() -> Column:
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in _RATIOS
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_RATIOS))


def _calibrate_threshold(labelled: DataFrame, score: Column) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, or the middle of any ties."""
    score_bins = labelled.groupBy(ceil(score * _SCORE_STEPS).alias("step"))
    gains = np.zeros(_SCORE_STEPS + 1, np.int64)
    for step, gain in score_bins.agg(F.sum(2 * col("quality") - 1)).collect():
        gains[step] = gain
    cumulative_gains = np.cumsum(gains)
    best_steps = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return int(best_steps[len(best_steps) // 2]) / _SCORE_STEPS


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 20_000,
    n_trees: int = 100,
    rows_per_tree: int = 256,
) -> DataFrame:
    """Return each row's ``rule_statistics`` with its ``anomaly_score`` and a ``kept`` flag.

    The forest is trained on at most ``training_rows`` documents that ``labels`` marks as good.
    A document is kept if it passes the fixed rules and its score is at most the ``threshold``,
    which is calibrated on all labelled documents that pass those rules. With fewer than two good
    examples, only the fixed rules apply.

    Null and empty texts have zero counts and fail. Texts are never truncated. Rows are evaluated
    independently, including duplicates and rows with a null id, and identical texts get identical
    results. Labels with nulls and other columns are ignored. Empty input produces empty output.
    """
    statistics = materialise(rule_statistics(docs))
    with scratch_tables(docs.sparkSession) as store:
        labelled = store(
            statistics.where("NOT base_failed").join(
                clean_quality_labels(labels), "doc_id"
            )
        )
        sample = sample_training_rows(labelled.where("quality = 1"), training_rows)
        examples = _to_feature_matrix(
            sample.select(_feature_vector()).toArrow()[0].combine_chunks()
        )
        forest = IsolationForest(examples, n_trees, rows_per_tree)

        @arrow_udf("double")
        def compute_anomaly_scores(features: pa.Array) -> pa.Array:
            return pa.array(forest.scores(_to_feature_matrix(features)))

        score = compute_anomaly_scores(_feature_vector())
        threshold = _calibrate_threshold(labelled, score) if len(examples) > 1 else 1.0
    scored = statistics.withColumns(
        {"anomaly_score": score, "threshold": lit(threshold)}
    )
    return scored.withColumn(
        "kept", expr("NOT base_failed AND anomaly_score <= threshold")
    )
