"""Train a pair of zstandard dictionaries that discriminate between two classes of text.

The default trainer keeps frequent substrings, which are the same common words in both classes, and their chance matches
outweigh the few discriminative ones. This trainer also uses a greedy cover, but of words frequent in one class *and*
rare in the other. Each dictionary also includes substrings of the other's words that are common in its own class, so
that a neutral word resembling a discriminative one compresses equally well with both.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The compressor's minimum match length. Texts have two spaces before each word and one after it, so
# a match needs four bytes at the start of a word but six in the middle.
MIN_MATCH = 6
WORD_START = b"  "

# A word or stem is discriminative if it is this many times as frequent in one class as in the other.
_MIN_FREQUENCY_RATIO = 16
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Down-weight a text for each selected stem it contains, so that later stems cover other texts.
_DECAY = 0.7
_MIN_GAIN = 1.2


class DictionaryTrainer:
    """Trains dictionaries from an index of each text's whitespace-delimited words shorter than ``word_byte_limit``."""

    def __init__(self, texts: list[bytes], word_byte_limit: int) -> None:
        words_per_text = (
            sorted({word for word in text.split() if len(word) < word_byte_limit})
            for text in texts
        )
        distinct = pa.chunked_array(
            [pa.array(words, pa.binary()) for words in words_per_text], pa.binary()
        )
        encoded = distinct.combine_chunks().dictionary_encode()
        self._words = encoded.dictionary
        self._word_of_pair = encoded.indices.to_numpy()
        self._text_of_pair = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            [len(chunk) for chunk in distinct.chunks],
        )
        stems = [
            self._words,
            *(
                pc.binary_slice(self._words, 0, length)
                for length in reversed(_STEM_LENGTHS)
            ),
        ]
        self._stems = [stem.dictionary_encode().indices.to_numpy() for stem in stems]

    def train(
        self, mask_a: np.ndarray, mask_b: np.ndarray, max_words: int
    ) -> tuple[bytes, bytes]:
        """Return the dictionary contents for two class masks, each with up to ``max_words`` discriminative words."""
        counts = [
            np.bincount(
                self._word_of_pair[mask[self._text_of_pair]], minlength=len(self._words)
            )
            for mask in (mask_a, mask_b)
        ]
        classes = [(mask_a, *counts), (mask_b, *reversed(counts))]
        terms = [
            self._telling_words(mask, own, other, max_words)
            for mask, own, other in classes
        ]
        shared = [
            self._common_stretches(words, own, other)
            for words, (_, own, other) in zip(reversed(terms), classes)
        ]
        return tuple(
            b"\0".join(words + substrings) for words, substrings in zip(terms, shared)
        )

    def _telling_words(
        self,
        mask: np.ndarray,
        own_freq: np.ndarray,
        other_freq: np.ndarray,
        max_words: int,
    ) -> list[bytes]:
        min_ratio = _MIN_FREQUENCY_RATIO * own_freq.sum() / max(other_freq.sum(), 1)
        pairs = np.flatnonzero(
            mask[self._text_of_pair]
            & (2 * own_freq >= min_ratio * other_freq)[self._word_of_pair]
        )
        entries, purities = [], []
        for word_to_stem in self._stems:
            own_sum, other_sum = (
                np.bincount(word_to_stem, freq, len(own_freq))
                for freq in (own_freq, other_freq)
            )
            threshold = min_ratio * (other_sum + 0.5)
            stems = word_to_stem[self._word_of_pair[pairs]]
            is_discriminative = (own_sum >= np.maximum(threshold, 2))[stems]
            unique_stems, stem_indices = np.unique(
                stems[is_discriminative], return_inverse=True
            )
            entries.append(
                np.stack(
                    [stem_indices + sum(map(len, purities)), pairs[is_discriminative]]
                )
            )
            purities.append(own_sum[unique_stems] / (own_sum + threshold)[unique_stems])
        (stems, pairs), purity = np.hstack(entries), np.concatenate(purities)
        text_ids = self._text_of_pair[pairs]
        word_ids = self._word_of_pair[pairs]
        # Count each text once per stem, even if several of its words share that stem.
        _, inverse, counts = np.unique(
            stems * len(mask) + text_ids, return_inverse=True, return_counts=True
        )
        pair_weights, text_weights, selected = (
            1 / counts[inverse],
            np.ones(len(mask)),
            [],
        )
        while len(selected) < max_words:
            gains = (
                np.bincount(stems, text_weights[text_ids] * pair_weights, len(purity))
                * purity
            )
            if gains.max(initial=0) < _MIN_GAIN:
                break
            best_mask = (stems == gains.argmax()) & (pair_weights > 0)
            selected += np.unique(word_ids[best_mask]).tolist()
            text_weights[text_ids[best_mask]] *= _DECAY
            pair_weights[np.isin(word_ids, word_ids[best_mask])] = 0
        return [
            WORD_START + self._words[word_id].as_py() + b" "
            for word_id in selected[:max_words]
        ]

    def _common_stretches(
        self, other_words: list[bytes], own_freq: np.ndarray, other_freq: np.ndarray
    ) -> list[bytes]:
        """Return the maximal substrings of the other class's words that are too common here to be discriminative."""
        min_ratio = _MIN_FREQUENCY_RATIO * other_freq.sum() / max(own_freq.sum(), 1)
        scores = {
            word[start:end]: 0.0
            for word in other_words
            for start in range(len(word))
            for end in range(start + MIN_MATCH, len(word) + 1)
        }
        seeds = {substring for substring in scores if len(substring) == MIN_MATCH}
        if not seeds:
            return []
        padded = pc.binary_join_element_wise(WORD_START, self._words, b" ", b"")
        seed_pattern = "|".join(
            "".join(f"\\x{byte:02x}" for byte in seed) for seed in sorted(seeds)
        )
        matches = np.flatnonzero(
            pc.match_substring_regex(padded, seed_pattern).to_numpy(
                zero_copy_only=False
            )
        )
        for word, weight in zip(
            padded.take(matches).to_pylist(),
            (min_ratio * own_freq - other_freq)[matches].tolist(),
        ):
            for start in range(len(word) - MIN_MATCH + 1):
                end = start + MIN_MATCH
                while end <= len(word) and word[start:end] in scores:
                    scores[word[start:end]] += weight
                    end += 1
        common = {substring for substring, weight in scores.items() if weight > 0}
        return sorted(
            common
            - {substring[1:] for substring in common}
            - {substring[:-1] for substring in common}
        )
