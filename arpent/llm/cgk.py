"""Locality-sensitive hashing (LSH) for edit distance, based on Chakraborty, Goldenberg and Koucký (2016).

At each step a random walk emits the current word, and a coin flip determined by that step and word decides whether it
advances. Walks over two similar windows diverge at an edit and soon realign, so a small edit distance
becomes a small Hamming distance. Each LSH key samples a few coordinates of the resulting embedding.
"""

from dataclasses import dataclass

import numpy as np

_KEYS_PER_WALK = 8
_COORDINATES_PER_KEY = 4
_WALKS_PER_ROUND = 4
_MAX_WALKS = 4096
# Recall is estimated on enough trials to expect this many misses at the target recall.
_EXPECTED_MISSES = 10


@dataclass(frozen=True)
class Walks:
    """CGK random walks: ``coins[step, walk]`` decides each move, and ``coordinates[walk, key]`` lists sampled steps."""

    coins: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> "Walks":
        """Sample random walks of ``2 * width`` steps, which on average reach the end of a window."""
        coins = rng.integers(
            1 << 64, size=(2 * width, n_walks), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            coins,
            rng.integers(
                2 * width, size=(n_walks, _KEYS_PER_WALK, _COORDINATES_PER_KEY)
            ),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window), zero-padded once a walk passes the end of its window."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        words = padded.ravel()
        positions = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint64)
        for step, coins in enumerate(self.coins):
            embeddings[step] = words[positions]
            positions += (embeddings[step] * coins[:, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, one column per window. Keys are salted by walk and step so they can share one table."""
        walk_ids = np.arange(len(self.coordinates))[:, None, None]
        sampled = self.embed(windows)[self.coordinates, walk_ids] + np.uint64(1)
        salts = self.coins[self.coordinates, walk_ids]
        return np.einsum("wkcn,wkc->wkn", sampled, salts).reshape(-1, len(windows))


def build_walks_for_recall(width: int, n_edits: int, recall: float, seed: int) -> Walks:
    """Add walks until a ``recall`` fraction of random windows still match on a key after ``n_edits`` random edits."""
    rng = np.random.default_rng([seed, width, n_edits])
    n_trials = round(_EXPECTED_MISSES / (1 - recall))
    texts = rng.integers(1, 1 << 64, size=(n_trials, width + n_edits), dtype=np.uint64)
    originals = texts[:, :width]
    edited = _apply_random_edits(texts, width, n_edits, rng)
    rounds = []
    while len(originals) > (1 - recall) * n_trials:
        if len(rounds) * _WALKS_PER_ROUND >= _MAX_WALKS:
            raise ValueError(
                f"A recall of {recall} is out of reach at {n_edits} edits in {width} words."
            )
        rounds.append(walks := Walks.draw(width, _WALKS_PER_ROUND, rng))
        missed = (walks.keys(originals) != walks.keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    return Walks(
        np.hstack([walks.coins for walks in rounds]),
        np.vstack([walks.coordinates for walks in rounds]),
    )


def _apply_random_edits(
    texts: np.ndarray, width: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, and return the first ``width`` words of each text."""
    columns = np.arange(texts.shape[1])
    for _ in range(n_edits):
        position = rng.integers(width, size=(len(texts), 1))
        shift = rng.integers(-1, 2, size=(len(texts), 1))
        shifted = np.take_along_axis(
            texts,
            np.clip(columns + shift * (columns >= position), 0, columns[-1]),
            axis=1,
        )
        new_words = rng.integers(1, 1 << 64, size=(len(texts), 1), dtype=np.uint64)
        texts = np.where((columns == position) & (shift <= 0), new_words, shifted)
    return texts[:, :width]
