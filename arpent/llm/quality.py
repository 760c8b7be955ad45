"""Text quality scoring with a weighted k-nearest-neighbour classifier in a latent semantic space.

A text's terms are its words, word shapes (capitals, digits and punctuation), word lengths and repetition
patterns. Hashed term frequencies are weighted by inverse document frequency and projected onto the leading
singular vectors of the labelled examples.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.frames import with_text_results
from arpent.llm.sampling import sample_labelled_docs
from arpent.llm.text import (
    WHITESPACE,
    TokenizedTexts,
    make_translation_table,
    lengths_to_offsets,
    mix64,
)

# Number of hash buckets per feature family: words, shapes, lengths and repetitions.
_FAMILY_SIZES = (512, 256, 32, 3)
_FAMILY_BOUNDS = lengths_to_offsets(list(_FAMILY_SIZES))
_NUM_TERMS = sum(_FAMILY_SIZES)
_CASE_SENSITIVE_TABLE = make_translation_table(WHITESPACE, lower_case=False)
# Word shapes map letters and digits to their character class. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * 154,
)
_PRODUCTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """The ``projection`` of terms into the latent space, and the unit ``vectors`` and ``labels`` of the examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(
        self, queries: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        scores = np.full(len(queries), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels):
            batch_size = max(1, _PRODUCTS_PER_BLOCK // len(self.labels))
            kth = max(0, len(self.labels) - neighbours)
            for start in range(0, len(queries), batch_size):
                cosines = queries[start : start + batch_size] @ self.vectors.T
                cutoff = np.partition(cosines, kth, axis=1)[:, kth, None]
                # Include ties with the k-th neighbour so the result does not depend on order or rounding.
                rows, nearest = np.nonzero(cosines > np.maximum(cutoff - 1e-12, 0))
                weights = (
                    cosines[rows, nearest] / cosines.max(axis=1)[rows]
                ) ** sharpness
                votes, total = (
                    np.bincount(rows, w, len(cosines))
                    for w in (weights * self.labels[nearest], weights)
                )
                np.divide(
                    votes,
                    total,
                    out=scores[start : start + batch_size],
                    where=total > 0,
                )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 48,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Fit on a seeded sample of at most ``max_examples`` documents whose ``label`` in ``labels`` is 0 or 1.

    Other labels, nulls and texts without words are ignored. The driver collects term vectors (3 KB each), not texts.
    """
    binary_labels = labels.select(id_column, F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    examples = sample_labelled_docs(
        docs, binary_labels, max_examples, False, id_column, text_column, seed
    )
    schema = "terms array<float>"
    terms = with_text_results(
        examples,
        "text",
        lambda texts: {"terms": list(compute_term_frequencies(texts))},
        schema,
    )
    table = (
        terms.select(F.xxhash64("text", "label").alias("order"), "label", "terms")
        .toArrow()
        .sort_by("order")
    )
    frequencies = (
        table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    has_words = frequencies.any(axis=1)
    frequencies = frequencies[has_words]

    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf = _l2_normalize(frequencies * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    components = eigenvectors[:, ::-1][:, : max(1, min(dimensions, len(frequencies)))]
    vectors = _l2_normalize(tfidf @ components)
    return QualityModel(
        idf[:, None] * components,
        vectors,
        table["label"].to_numpy()[has_words].astype(np.float64),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 10,
    sharpness: float = 16.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality``: the mean label of the nearest examples, weighted by cosine similarity ** ``sharpness``.

    The search is exact: each full text is compared with every example. Null texts and texts without words score 0.
    A text with no similar example gets the mean label, or 0.5 if the model has no examples.
    """

    def score_batch(texts: pa.Array) -> dict:
        frequencies = compute_term_frequencies(texts)
        scores = model.vote(
            _l2_normalize(frequencies @ model.projection), neighbours, sharpness
        )
        return {"quality": np.where(frequencies.any(axis=1), scores, 0.0)}

    return with_text_results(docs, text_column, score_batch, "quality double")


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term's relative frequency."""
    words = TokenizedTexts(texts, _CASE_SENSITIVE_TABLE)
    families = (
        words.hashes,
        _hash_word_shapes(words),
        np.minimum(words.ends - words.starts, 31),
        _classify_repetitions(words),
    )
    indices = [
        words.owners * _NUM_TERMS + offset + (terms % size).astype(np.int64)
        for terms, offset, size in zip(families, _FAMILY_BOUNDS, _FAMILY_SIZES)
    ]
    counts = np.bincount(
        np.concatenate(indices), minlength=len(texts) * _NUM_TERMS
    ).reshape(len(texts), _NUM_TERMS)
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(np.float32)


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte."""
    char_classes = np.frombuffer(_CHAR_CLASS_TABLE, np.uint8).astype(np.uint64)
    positions = (words.starts, (words.starts + words.ends) >> 1, words.ends - 1)
    first, middle, last = (char_classes[words.data[pos]] for pos in positions)
    return mix64(first << np.uint64(16) | middle << np.uint64(8) | last)


def _classify_repetitions(words: TokenizedTexts) -> np.ndarray:
    """Label each word 2 if it repeats the previous word, else 1 if it starts a previously seen trigram, else 0."""
    text_indices = words.owners.view(np.uint64)
    unigrams = words.hashes + text_indices
    classes = np.zeros(len(text_indices), np.int64)
    # Dictionary codes are assigned in order of first appearance.
    codes = (
        pa.array(words.gram_hashes(3) + text_indices)
        .dictionary_encode()
        .indices.to_numpy()
    )
    classes[1:] = np.where(
        unigrams[1:] == unigrams[:-1], 2, codes[1:] <= np.maximum.accumulate(codes)[:-1]
    )
    return classes


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)
