"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of -1 and 1 bits, and each bit is predicted by a logistic classifier on hashed byte
n-grams. A text is assigned the codeword with the lowest loss, weighting each bit by its accuracy for that
language. This is the loss-weighted decoding of Escalera, Pujol and Radeva (2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.frames import pack_rows, unpack_rows, with_text_results
from arpent.llm.sampling import sample_labelled_docs
from arpent.llm.text import ALPHABETIC, to_utf8_bytes, fold_case_and_punctuation

UNDETERMINED = "und"

_NUM_BUCKETS = 1 << 16
# Bit masks and odd hash multipliers for n-grams of one to four bytes.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
# Training examples are split into snippets with these word counts, so the model also handles short texts.
_SNIPPET_WORDS = (2, 4, 8, 16, 48)
# Confidence grows with a text's n-gram count, capped at roughly that of the longest snippet.
_EVIDENCE_CAP = 1000
_CHUNK_BYTES = 1 << 16
_LEARNING_RATE = 0.5
_EPOCHS = 2


@dataclass(frozen=True)
class LanguageModel:
    """Holds one row of ``codewords`` and ``bit_weights`` per language, and of ``coefficients`` per n-gram bucket."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    coefficients: np.ndarray

    def margins(self, text: bytes) -> np.ndarray:
        return sum(
            values @ self.coefficients.take(buckets, axis=0)
            for buckets, values in _extract_ngram_features(text)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities."""
        positive_weights, negative_weights = (
            self.bit_weights * (self.codewords == bit) for bit in (1, -1)
        )
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Two codewords differ in half of their bits, so twice their loss difference is a mean log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    example_characters: int = 1500,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a seeded sample of the documents that have a non-null language ``label`` in ``labels``.

    The sample has at most ``max_examples`` documents, balanced across languages. Each contributes a substring of
    at most ``example_characters`` at a seeded random offset. Allow a few hundred examples per language.
    """
    string_labels = labels.select(id_column, F.col("label").cast("string"))
    examples = sample_labelled_docs(
        docs, string_labels, max_examples, True, id_column, text_column, seed
    )
    start = f"1 + pmod(xxhash64({seed}, text), greatest(length(text) - {example_characters}, 0) + 1)"
    table = examples.selectExpr(
        "label", f"substring(text, int({start}), {example_characters}) AS text"
    ).toArrow()
    texts = sorted(
        zip(
            table["label"].to_pylist(),
            to_utf8_bytes(fold_case_and_punctuation(table["text"].combine_chunks())),
        )
    )
    snippets = [
        (language, snippet)
        for language, text in texts
        for snippet in _split_into_snippets(text)
    ]
    return _train(snippets, np.random.default_rng(seed))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_odds: float = 1.5,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's predicted ``language``, its probability (``language_score``) and an ``ambiguous`` flag.

    A prediction is ambiguous if it is less than ``min_odds`` times as likely as the runner-up. Ties go to the first
    language in code point order. Texts that are null or contain no letters are labelled ``und``, scored 0 and
    flagged as ambiguous. The same applies to every text if the model has no languages.
    """

    def identify(texts: pa.Array) -> dict:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_confident = np.zeros(len(texts), bool)
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if model.languages and len(valid_indices):
            margins = [
                model.margins(text)
                for text in to_utf8_bytes(
                    fold_case_and_punctuation(texts.take(valid_indices))
                )
            ]
            probabilities = model.decode(np.array(margins, np.float64))
            second_best, best = np.sort(
                np.pad(probabilities, ((0, 0), (1, 0))), axis=1
            )[:, -2:].T
            predictions[valid_indices] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_indices], is_confident[valid_indices] = (
                best,
                best >= min_odds * second_best,
            )
        return {
            "language": predictions,
            "language_score": scores,
            "ambiguous": ~is_confident,
        }

    return with_text_results(
        docs,
        text_column,
        identify,
        "language string, language_score double, ambiguous boolean",
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_odds: float = 1.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows that ``identify_language`` flags as ambiguous, leaving the rest unchanged."""
    return unpack_rows(
        identify_language(pack_rows(docs, text=text_column), model, min_odds).filter(
            "NOT ambiguous"
        )
    )


def codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Generate one codeword per language.

    Uses an exhaustive code for up to five languages. For more, samples random balanced codes and picks the one
    with the largest minimum Hamming distance.
    """
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _split_into_snippets(text: bytes) -> Iterator[bytes]:
    words = text.translate(ALPHABETIC).split()
    sizes = cycle(_SNIPPET_WORDS)
    while words:
        size = next(sizes)
        yield b" ".join(words[:size])
        words = words[size:]


def _extract_ngram_features(
    text: bytes, step: int = _CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram buckets and values per ``step`` bytes of normalised text. Runs of non-letters become one space."""
    padded = b" %b \0\0\0" % b" ".join(text.translate(ALPHABETIC).split())
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    num_ngrams = len(windows) * len(_NGRAM_MASKS)
    scale = np.float32(math.sqrt(min(num_ngrams, _EVIDENCE_CAP)) / num_ngrams)
    for start in range(0, len(windows), step):
        hashes = np.sort(
            (windows[start : start + step].copy() & _NGRAM_MASKS) * _HASH_MULTIPLIERS
            >> np.uint32(16),
            axis=None,
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1, [len(hashes)]]
        )
        yield hashes[bounds[:-1]], (bounds[1:] - bounds[:-1]).astype(np.float32) * scale


def _train(
    snippets: list[tuple[str, bytes]], rng: np.random.Generator
) -> LanguageModel:
    """Fit the bit classifiers with AdaGrad, measuring their accuracy by progressive validation in the first epoch."""
    languages = {
        name: index
        for index, name in enumerate(sorted({language for language, _ in snippets}))
    }
    code = codewords(len(languages), rng).astype(np.float32)
    coefficients = np.zeros((_NUM_BUCKETS, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(coefficients, 0.01)
    correct_counts = np.ones(code.shape)
    for epoch in range(_EPOCHS):
        for index in rng.permutation(len(snippets)):
            name, snippet = snippets[index]
            language, [(buckets, values)] = languages[name], _extract_ngram_features(
                snippet, step=len(snippet) + 2
            )
            weights = coefficients.take(buckets, axis=0)
            signed_margins = code[language] * (values @ weights)
            if epoch == 0:
                correct_counts[language] += signed_margins > 0
            gradient = values[:, None] * (
                code[language] * (1 - np.tanh(signed_margins / 2)) / 2
            )
            squared_grad_sums[buckets] = updated_sums = (
                squared_grad_sums.take(buckets, axis=0) + gradient * gradient
            )
            coefficients[buckets] = weights + _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    return LanguageModel(
        tuple(languages),
        code,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        coefficients,
    )
