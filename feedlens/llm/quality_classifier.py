"""Score document quality with a k-nearest-neighbours classifier.

Documents are compared in a latent semantic space (Deerwester et al., 1990): their TF-IDF vectors
are projected onto the top singular vectors of the labelled documents. The terms are hashed words
and word shapes, so that low-quality text is detected regardless of vocabulary.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from feedlens.llm.arrays import from_binary, mix64, parent_indices, to_binary
from feedlens.llm.documents import select_id_and_text
from feedlens.llm.labelled import clean_quality_labels, sample_training_rows
from feedlens.llm.words import Words, text_slices

# Number of hashed features: the first half for words, the second for word shapes.
NUM_TERMS = 1024

# Documents per block, which bounds the memory used by their similarities to all labelled vectors.
_BLOCK_ROWS = 256

# Maps uppercase letters to A, digits to 0, and lowercase letters and non-ASCII bytes to a.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root-scaled term counts, with one row per text.

    A word's shape combines the classes of its first and last characters with its binned length.
    A word that repeats the previous word gets a special shape instead.
    """
    words = Words(texts)
    hashes = words.hashes()
    rows = parent_indices(words.bounds)
    char_classes = np.frombuffer(words.data.translate(_CHAR_SHAPE_TABLE), np.uint8)
    shapes = np.minimum((words.ends - words.starts) // 4, 4)
    shapes = (shapes << 8 | char_classes[words.starts]) << 8 | char_classes[
        words.ends - 1
    ]
    shapes[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])] = -1
    half = NUM_TERMS // 2
    terms = np.stack([hashes % half, mix64(shapes) % half + half]).view(np.int64)
    counts = np.bincount(
        (rows * NUM_TERMS + terms).ravel(), minlength=len(texts) * NUM_TERMS
    )
    return np.sqrt(counts.reshape(-1, NUM_TERMS), dtype=np.float32)


class QualityModel(NamedTuple):
    """The ``projection`` from term frequencies to the latent space, and the labelled vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls, frequencies: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "QualityModel":
        doc_frequencies = np.count_nonzero(frequencies, axis=0)
        idf = np.log((1 + len(labels)) / (1 + doc_frequencies), dtype=np.float32) + 1
        tfidf = _normalise_rows(frequencies * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
        projection = idf[:, None] * eigenvectors[:, top_indices]
        return cls(
            projection,
            _normalise_rows(frequencies @ projection),
            labels.astype(np.float32),
        )

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted fraction of positive labels among each text's neighbours."""
        frequencies = term_frequencies(texts)
        scores = 0.5 * frequencies.any(axis=1)
        if len(self.labels):
            similarities = (
                _normalise_rows(frequencies @ self.projection) @ self.vectors.T
            )
            kth = max(len(self.labels) - neighbours, 0)
            min_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
            weights = np.where(similarities >= min_similarity.clip(0), similarities, 0)
            positive = weights @ self.labels
            negative = weights @ (1 - self.labels)
            np.divide(
                positive, positive + negative, out=scores, where=positive + negative > 0
            )
        return scores


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_rows: int = 8192, dimensions: int = 64
) -> QualityModel:
    """Fit a model on the full text of at most ``training_rows`` labelled documents.

    Each document uses 4 KB during fitting and ``4 * dimensions`` bytes in the model. Labels with
    nulls or no matching document are ignored. Duplicate ids use their lexicographically largest text.
    """

    @arrow_udf("binary")
    def pack_term_frequencies(texts: pa.Array) -> pa.Array:
        blocks = [
            term_frequencies(texts[chunk]) for chunk in text_slices(texts, _BLOCK_ROWS)
        ]
        return to_binary(
            np.concatenate(blocks).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
        )

    docs = select_id_and_text(docs)
    sample = sample_training_rows(
        clean_quality_labels(labels).join(docs, "doc_id", "semi"), training_rows
    )
    examples = (
        docs.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(pack_term_frequencies(F.max("text")).alias("frequencies"))
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = from_binary(examples["frequencies"], np.float32)[0].reshape(
        -1, NUM_TERMS
    )
    return QualityModel.fit(frequencies, examples["quality"].to_numpy(), dimensions)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Scoring uses only the text, untruncated, and compares it with every labelled vector. Vectors
    tied with the last of the ``neighbours`` also vote. Null and blank texts score 0. Other texts
    score 0.5 if no labelled document is similar or the model has no labels. Duplicate rows and
    rows with a null id are scored like any other. Existing ``score`` and ``predicted`` columns are
    overwritten, other columns pass through, and empty input produces empty output.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        chunks = text_slices(texts, _BLOCK_ROWS)
        return pa.array(
            np.concatenate(
                [local_model.scores(texts[chunk], neighbours) for chunk in chunks]
            )
        )

    # Spark would inline a deterministic UDF into downstream filters and evaluate it twice.
    scored = docs.withColumn(
        "score", score_texts.asNondeterministic()(col("text").cast("string"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
