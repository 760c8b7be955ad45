"""Toxicity scoring based on compression distance.

Each text is split into windows of a few words. Each window is compressed with two zstandard dictionaries, one
trained on toxic text and one on non-toxic text. Its *gain* is the number of bytes the toxic dictionary saves over
the other. Gain thresholds are calibrated to target false positive rates on non-toxic windows. Logistic regression
then scores a text from its number of flagged windows relative to the number expected for its length.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.dictionaries import MIN_MATCH, WORD_START, DictionaryTrainer
from arpent.llm.frames import with_text_results
from arpent.llm.sampling import sample_labelled_docs
from arpent.llm.text import ALPHANUMERIC, to_utf8_bytes, fold_case_and_punctuation
from arpent.scratch import materialized

# Windows end on a word boundary and stay under 64 bytes. At that size zstandard starts entropy-coding unmatched
# literals, which causes jumps in compressed size that are larger than any gain.
_WINDOW_BYTES = 58
_WINDOW_PATTERN = re.compile(
    rb"[^ ].{0,%d} |[^ ]{1,%d}" % (_WINDOW_BYTES - 2, _WINDOW_BYTES)
)
# zstandard stores a block uncompressed if savings are small. Padding with repeated bytes makes every saving measurable.
_RUN = b"\1" * 24
_FALSE_POSITIVE_RATES = np.array([1e-2, 2e-3, 4e-4, 8e-5])
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The ``toxic`` and ``ordinary`` compression dictionaries, gain ``thresholds`` and their per-window false positive
    rates (``alarm_rates``). ``coefficients`` holds the logistic regression intercept and one weight per threshold.
    """

    toxic: bytes
    ordinary: bytes
    thresholds: np.ndarray
    alarm_rates: np.ndarray
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        gains = compute_compression_gains(_normalise(texts), self.toxic, self.ordinary)
        scores = _sigmoid(
            _evidence(gains, self.thresholds, self.alarm_rates) @ self.coefficients
        )
        return scores * [len(window_gains) > 0 for window_gains in gains]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_sample_bytes: int = 16 << 20,
    dictionary_words: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> ToxicityModel:
    """Fit on a seeded sample of the documents whose ``label`` in ``labels`` is 1 (toxic) or 0; others are ignored.

    The sample is limited to ``max_examples`` untruncated texts and ``max_sample_bytes`` in total. Calibration uses
    only out-of-fold gains, computed with dictionaries that were trained without the example.
    """
    binary_labels_df = labels.select(id_column, F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample_df = sample_labelled_docs(
        docs, binary_labels_df, max_examples, False, id_column, text_column, seed
    )
    with materialized(
        sample_df.selectExpr(
            "*", "xxhash64(text) AS draw", "octet_length(text) AS size"
        )
    ) as examples_df:
        remaining_bytes, excluded_hashes = max_sample_bytes, []
        for text_hash, size in sorted(examples_df.select("draw", "size").collect()):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_hashes.append(text_hash)
        excluded_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(excluded_hashes, pa.int64())})
        )
        table = examples_df.join(
            F.broadcast(excluded_df), "draw", "left_anti"
        ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    return _calibrate(
        _normalise(table["text"].combine_chunks()),
        table["label"].to_numpy() == 1,
        dictionary_words,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the text would be labelled toxic, based on all of its windows.

    Null texts and texts without words score 0. A model not trained on both classes scores all other texts at roughly
    the fraction of toxic examples, or 0.5 if the training set was empty. Identical texts get identical scores.
    """
    return with_text_results(
        docs,
        text_column,
        lambda texts: {"toxicity": model.score(texts)},
        "toxicity double",
    )


def compute_compression_gains(
    texts: Sequence[bytes], toxic_dictionary: bytes, non_toxic_dictionary: bytes
) -> list[np.ndarray]:
    """Return each text's per-window gains: compressed size with the non-toxic dictionary minus that with the toxic one."""
    compress_toxic = _make_compressor(toxic_dictionary).compress
    compress_non_toxic = _make_compressor(non_toxic_dictionary).compress
    padded_windows = (
        (WORD_START + window + _RUN for window in _WINDOW_PATTERN.findall(text))
        for text in texts
    )
    return [
        np.fromiter(
            (len(compress_non_toxic(w)) - len(compress_toxic(w)) for w in windows),
            np.int8,
        )
        for windows in padded_windows
    ]


def _normalise(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, strip punctuation and join its words with the separator used in the dictionaries."""
    return [
        WORD_START.join(text.translate(ALPHANUMERIC).split()) + b" "
        for text in to_utf8_bytes(fold_case_and_punctuation(texts))
    ]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=5,
    )
    # Pad the dictionary because its first and last bytes are never matched.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _calibrate(
    texts: list[bytes], is_toxic: np.ndarray, dictionary_words: int
) -> ToxicityModel:
    trainer = DictionaryTrainer(texts, _WINDOW_BYTES)
    folds = np.arange(len(texts)) * _NUM_FOLDS // max(len(texts), 1)
    gains = []
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        dictionaries = trainer.train(
            is_toxic & ~held_out, ~is_toxic & ~held_out, dictionary_words
        )
        gains += compute_compression_gains(
            [texts[index] for index in np.flatnonzero(held_out)], *dictionaries
        )
    non_toxic_gains = np.concatenate(
        [[0], *(gains[index] for index in np.flatnonzero(~is_toxic))]
    )
    thresholds = np.unique(
        np.quantile(non_toxic_gains, 1 - _FALSE_POSITIVE_RATES, method="higher")
    )
    false_positive_rates = (
        (non_toxic_gains[:, None] > thresholds).sum(axis=0) + 1
    ) / len(non_toxic_gains)
    coefficients = _fit_logistic(
        _evidence(gains, thresholds, false_positive_rates), is_toxic
    )
    return ToxicityModel(
        *trainer.train(is_toxic, ~is_toxic, dictionary_words),
        thresholds,
        false_positive_rates,
        coefficients
    )


def _evidence(
    gains: list[np.ndarray], thresholds: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Build per-text features: an intercept and, per threshold, log((1 + flagged windows) / (1 + expected false positives))."""
    features = np.ones((len(gains), 1 + len(thresholds)))
    for row, window_gains in zip(features, gains):
        row[1:] = np.log(
            (1 + (window_gains > thresholds[:, None]).sum(axis=1))
            / (1 + len(window_gains) * false_positive_rates)
        )
    return features


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, dropping negative-weight features so flags never lower a score."""
    is_active = np.ones(features.shape[1], bool)
    while True:
        inputs = features * is_active
        coefficients = np.zeros(len(is_active))
        while True:
            probabilities = _sigmoid(inputs @ coefficients)
            gradient = (
                inputs.T @ (labels - probabilities) - _RIDGE_PENALTY * coefficients
            )
            step = np.linalg.solve(
                (inputs.T * probabilities * (1 - probabilities)) @ inputs
                + _RIDGE_PENALTY * np.eye(len(is_active)),
                gradient,
            )
            coefficients += step / max(1, np.abs(step).max())
            if gradient @ step < 1e-10:
                break
        if coefficients[1:].min(initial=0) >= 0:
            return coefficients
        is_active[1 + coefficients[1:].argmin()] = False
