"""Benchmark decontamination: find benchmark items in training texts by word-level edit distance.

Each item is indexed by the CGK hash keys of a window of roughly its own length. Windows of the same sizes slide
over every text word by word. A window that shares a key with an item is a candidate, verified by the exact edit
distance from the whole item to the best nearby passage. The index is broadcast, so the corpus is not shuffled.

A window is only embedded if enough of its bigrams occur in some item of its size. An edit changes at
most two bigrams, so this prefilter skips most of the work without losing matches.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.cgk import build_walks_for_recall
from arpent.llm.frames import pack_rows, unpack_rows, with_text_results
from arpent.llm.text import (
    ALPHANUMERIC,
    TokenizedTexts,
    fold_case_and_punctuation,
    expand_ranges,
)
from arpent.scratch import materialize

# Longer items are indexed in chunks. By the pigeonhole principle, some chunk has at most its share of the edits.
_MAX_WINDOW = 64
# Index size per item word, including its keys, and the maximum number of embedding elements per batch.
_INDEX_BYTES_PER_WORD = 400
_MAX_BATCH_ELEMENTS = 1 << 20


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    max_edit_ratio: float = 0.2,
    target_recall: float = 0.99,
    min_item_words: int = 5,
    text_column: str = "text",
    index_bytes: int = 64 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add a ``leaks`` column of the passages anywhere in each text that match a ``text`` in ``items``, by position.

    A passage matches if its word-level edit distance to the item is at most ``max_edit_ratio`` of the item's word
    count, ignoring case and punctuation. Each leak has the ``item_id``, the ``distance``, and the zero-based
    ``first_word`` and ``last_word``. There are no false positives. Exact copies are always found, and copies with
    the maximum number of edits at random positions are found with at least ``target_recall``.

    Null and empty texts have no leaks. Null items are ignored, as are items under ``min_item_words`` words, which
    would match by chance. Items are deduplicated by text, keeping the smallest id. If the index would exceed
    roughly ``index_bytes``, the items are split into shards, each requiring its own pass over the corpus.
    """
    if not (
        0 <= max_edit_ratio <= 1 / 3 and 0 < target_recall < 1 and min_item_words >= 1
    ):
        raise ValueError(
            "max_edit_ratio must be from 0 to 1/3, target_recall below 1 and min_item_words positive."
        )
    items = (
        items.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    n_words = items.agg(
        F.sum(
            F.regexp_count(
                "text", F.lit(r"\p{IsIdeographic}|[\p{L}\p{N}&&\P{IsIdeographic}]+")
            )
        )
    )
    n_shards = max(
        1, math.ceil((n_words.first()[0] or 0) * _INDEX_BYTES_PER_WORD / index_bytes)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"found array<struct<first_word: long, last_word: long, item_id: {id_type}, distance: int>>"

    rows = pack_rows(docs, leaks=F.array())
    for shard in range(n_shards):
        table = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = _ItemIndex(table, max_edit_ratio, target_recall, min_item_words, seed)
        rows = with_text_results(
            materialize(rows) if shard else rows,
            F.col("row")[text_column],
            index.search,
            schema,
        )
        rows = rows.select("row", F.concat("leaks", "found").alias("leaks"))
    return unpack_rows(rows, leaks=F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_column: str = "text", **options: float
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match with these options, leaving the rest unchanged."""
    annotated = find_benchmark_passages(
        pack_rows(docs, text=text_column), items, **options
    )
    return unpack_rows(annotated.filter("size(leaks) = 0"))


def find_fuzzy_matches(
    pattern: np.ndarray, text: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, start, end) for non-overlapping passages within ``max_edits`` of the pattern, closest first."""
    # Each DP cell encodes ``distance * base + start``, so taking the minimum also tracks the passage start.
    base = len(text) + 1
    row = np.arange(base)
    insertion_costs = np.arange(base) * base
    for word in pattern:
        next_row = row + base
        np.minimum(next_row[1:], row[:-1] + base * (text != word), out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    ends = np.flatnonzero(row // base <= max_edits)
    covered = np.zeros(len(text), bool)
    for cell, end in sorted(zip(row[ends].tolist(), ends.tolist())):
        distance, start = divmod(cell, base)
        if not covered[start:end].any():
            covered[start:end] = True
            yield distance, start, end


def _words(texts: pa.Array) -> TokenizedTexts:
    """Normalize and tokenize texts, treating each character as a word in scripts written without spaces."""
    spaced = pc.replace_substring_regex(
        fold_case_and_punctuation(texts),
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]",
        r" \0 ",
    )
    return TokenizedTexts(spaced, ALPHANUMERIC)


class _WindowTable:
    """A sorted LSH key table for the item windows of a given ``width`` at the word offsets ``starts``."""

    def __init__(
        self,
        items: TokenizedTexts,
        starts: np.ndarray,
        width: int,
        edits: int,
        recall: float,
        seed: int,
    ) -> None:
        self.width, self.edits = width, edits
        self._walks = build_walks_for_recall(width, edits, recall, seed)
        keys, window_starts = (
            np.concatenate(arrays) for arrays in zip(*self._keys(items, starts))
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._starts = window_starts[order].astype(np.int32)
        self._shift = np.uint64(64 - (4 * len(keys)).bit_length())
        self._present = np.zeros(1 << (64 - int(self._shift)), bool)
        self._present[keys >> self._shift] = True

    def collisions(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the paired start offsets of text windows and item windows that share a key."""
        for keys, window_starts in self._keys(words, starts):
            candidates = np.flatnonzero(
                self._present[(keys >> self._shift).view(np.int64)]
            )
            first, end = (
                np.searchsorted(self._sorted_keys, keys[candidates], side)
                for side in ("left", "right")
            )
            yield np.repeat(window_starts[candidates], end - first), self._starts[
                expand_ranges(first, end - first)
            ]

    def _keys(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(1, _MAX_BATCH_ELEMENTS // self._walks.coins.size)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            positions = batch_starts[:, None] + np.arange(self.width)
            in_bounds = positions < words.bounds[words.owners[batch_starts] + 1, None]
            keys = self._walks.keys(
                words.hashes.take(positions, mode="clip") * in_bounds
            )
            yield keys.ravel(), np.tile(batch_starts, len(keys))


class _ItemIndex:
    def __init__(
        self,
        items: pa.Table,
        max_edit_ratio: float,
        recall: float,
        min_words: int,
        seed: int,
    ) -> None:
        words = _words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._edits = np.floor(words.counts * max_edit_ratio + 1e-9).astype(np.int64)
        starts = defaultdict(list)
        max_edits = defaultdict(int)
        for item_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if (size := end - start) >= min_words:
                n_chunks = math.ceil(size / _MAX_WINDOW)
                # Round down to three significant bits: this gives 20 widths, each within 20% of the chunk length.
                dropped_bits = max(0, (size // n_chunks).bit_length() - 3)
                width = size // n_chunks >> dropped_bits << dropped_bits
                starts[width] += [
                    start + chunk * size // n_chunks for chunk in range(n_chunks)
                ]
                max_edits[width] = max(
                    max_edits[width], int(self._edits[item_idx]) // n_chunks
                )
        self._tables = [
            _WindowTable(words, np.array(starts[w]), w, max_edits[w], recall, seed)
            for w in sorted(starts)
        ]

        # Map each bigram hash to a bitmask of the tables whose windows contain it.
        self._pair_bits = max(16, (16 * len(words.hashes)).bit_length())
        self._pairs, slots = np.zeros(1 << self._pair_bits, np.int32), words.pair_slots(
            self._pair_bits
        )
        for bit, table in enumerate(self._tables):
            self._pairs[
                slots[
                    np.array(starts[table.width])[:, None] + np.arange(table.width - 1)
                ]
            ] |= (1 << bit)

    def search(self, texts: pa.Array) -> dict:
        words = _words(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, item_idx, low, high in self._regions(words):
            pattern = self._hashes[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            region = words.hashes[low:high]
            max_edits = self._edits[item_idx]
            region_words = set(region.tolist())
            if sum(word not in region_words for word in pattern.tolist()) > max_edits:
                continue
            offset = low - words.bounds[text_idx]
            for distance, start, end in find_fuzzy_matches(pattern, region, max_edits):
                matches[text_idx].append(
                    (offset + start, offset + end - 1, self._ids[item_idx], distance)
                )
        return {"found": matches}

    def _regions(self, words: TokenizedTexts) -> list[list[int]]:
        """Return candidate regions as [text index, item index, start, end], merging overlaps per text and item."""
        regions: list[list[int]] = []
        for text_idx, item_idx, start in sorted(set(self._candidates(words))):
            size = self._bounds[item_idx + 1] - self._bounds[item_idx]
            pad = 2 * self._edits[item_idx]
            low = max(start - pad, words.bounds[text_idx])
            high = min(start + size + pad, words.bounds[text_idx + 1])
            if (
                regions
                and regions[-1][:2] == [text_idx, item_idx]
                and low < regions[-1][3]
            ):
                regions[-1][3] = high
            else:
                regions.append([text_idx, item_idx, low, high])
        return regions

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated match start) for each window that shares a key with an item."""
        remaining = words.remaining()
        table_masks = self._pairs[words.pair_slots(self._pair_bits)] * (remaining > 1)
        for bit, table in enumerate(self._tables):
            span = max(1, table.width - 1 + table.edits)
            prefix_sums = np.cumsum(
                np.pad(table_masks >> bit & 1, (1, span - 1)), dtype=np.int32
            )
            starts = np.flatnonzero(
                prefix_sums[span:] - prefix_sums[:-span]
                >= table.width - 1 - 2 * table.edits
            )
            starts = starts[remaining[starts] >= table.width - table.edits]
            for text_offsets, item_offsets in table.collisions(words, starts):
                item_indices = np.searchsorted(self._bounds, item_offsets, "right") - 1
                match_starts = text_offsets - (
                    item_offsets - self._bounds[item_indices]
                )
                yield from zip(
                    words.owners[text_offsets].tolist(),
                    item_indices.tolist(),
                    match_starts.tolist(),
                )
