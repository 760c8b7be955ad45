import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from arpent.llm.minhash import (
    MinHash,
    _NearDuplicateSearch,
    drop_near_duplicates,
    near_duplicate_components,
)
from arpent.llm.queries import text_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    reference_connected_components,
    words,
)
from tests.support import make_df, to_sorted_tuples


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def brute_force_deduplicate(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    sets = list(map(shingles, texts))
    pairs = combinations(
        [index for index, shingle_set in enumerate(sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (index, len(sets[index]), root, root == index) for index, root in roots.items()
    ]


def find_similar_pairs(
    sets: dict[int, np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield the key pairs of all sorted sets whose Jaccard similarity meets the threshold.

    Uses prefix filtering: two sets can only meet the threshold if their prefixes share an element.
    """
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        prefix = members[: len(members) * (100 - threshold_pct) // 100 + 1].tolist()
        for candidate in {
            indexed_key for member in prefix for indexed_key in inverted_index[member]
        }:
            overlap = len(np.intersect1d(members, sets[candidate], assume_unique=True))
            if 100 * overlap >= threshold_pct * (
                len(members) + len(sets[candidate]) - overlap
            ):
                yield key, candidate
        for member in prefix:
            inverted_index[member].append(key)


def replace_random_words(base_words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(base_words)), num_edits)
    return [
        f"edit{seed}" if index in positions else word
        for index, word in enumerate(base_words)
    ]


def generate_corpus() -> list[str | None]:
    """Generate a shuffled corpus for near-duplicate detection.

    It contains variants of one text and their own near-duplicates, a chain of overlapping sliding windows,
    documents that share a common passage, and edge cases.
    """
    base_words, stream = words(200, 0), words(400, 1)
    variants = [replace_random_words(base_words, seed % 7, seed) for seed in range(70)]
    texts = [
        " ".join(text)
        for text in variants
        + [
            replace_random_words(text, 2, 100 + seed)
            for seed, text in enumerate(variants)
        ]
    ]
    texts += [" ".join(stream[start : start + 120]) for start in range(0, 280, 7)]
    texts += [
        f"{generate_text(60, 2)} {generate_text(4 + seed, 200 + seed)}"
        for seed in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "One  two\nTHREE",
        "one two three",
        "one two",
        "É a",
        "é a",
    ]
    random.Random(3).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(85, 1_000_000), (85, 8000), (80, 20_000)]
)
def test_components_match_brute_force_at_any_block_size(percent, block_shingles):
    texts = generate_corpus()
    components_df = near_duplicate_components(
        documents(texts), MinHash(percent / 100), block_shingles=block_shingles
    )
    assert to_sorted_tuples(
        components_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_deduplicate(texts, percent)


def test_components_match_reference_on_largest_sample(spark, data_root):
    rows = to_sorted_tuples(
        pq.read_table(data_root / "sf0.1" / "documents.parquet"), "doc_id", "text"
    )
    shingle_hashes = {
        doc_id: np.sort(np.fromiter(map(hash, shingles(text)), np.int64))
        for doc_id, text in rows
    }
    roots = reference_connected_components(
        list(shingle_hashes), find_similar_pairs(shingle_hashes, 85)
    )
    actual = to_sorted_tuples(
        text_duplicates(spark, str(data_root / "sf0.1")),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [
        (doc_id, len(shingle_hashes[doc_id]), root) for doc_id, root in roots.items()
    ]


def test_large_cluster_and_common_passage_skip_cross_block_comparisons(monkeypatch):
    original_link_tiles = _NearDuplicateSearch._link_tiles
    tile_counts = []

    def spy_link_tiles(search, tiles, candidates):
        tile_counts.append(tiles.count())
        return original_link_tiles(search, tiles, candidates)

    monkeypatch.setattr(_NearDuplicateSearch, "_link_tiles", spy_link_tiles)
    texts = [f"{generate_text(150, 0)} copy{index}" for index in range(300)]
    texts += [
        f"{generate_text(100, 1)} {generate_text(40, 2 + index)}"
        for index in range(300)
    ]
    components_df = near_duplicate_components(documents(texts), block_shingles=15_000)
    assert collect_ordered_by_id(components_df, "component_id") == [0] * 300 + list(
        range(300, 600)
    )
    assert tile_counts[1:] == [0]


def test_search_scans_corpus_twice_even_when_candidate_groups_are_split(spark):
    texts = generate_corpus()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(texts)
    _NearDuplicateSearch(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        MinHash(),
        "doc_id",
        "text",
        20_000,
    ).components().collect()
    assert rows_read.value == 2 * len(texts)


def test_links_pair_at_threshold_but_not_below():
    first, second = ([f"{prefix}{index}" for index in range(104)] for prefix in "ab")
    texts = [" ".join(text) for text in (first, first[:89], second, second[:88])]
    assert collect_ordered_by_id(
        near_duplicate_components(documents(texts), MinHash(0.85)), "component_id"
    ) == [0, 0, 2, 3]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids():
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (4, text_b),
        (4, text_b),
        (None, text_a),
        (5, text_c),
        (6, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(make_df("doc_id long, text string", rows))
    assert to_sorted_tuples(deduplicated_df) == [
        (None, text_a),
        (1, text_a),
        (3, text_b),
        (5, text_c),
        (6, None),
        (7, None),
    ]


def test_lsh_bands_satisfy_max_false_negative_rate():
    for threshold in (0.5, 0.8, 0.95):
        minhash = MinHash(threshold)
        assert (1 - threshold**minhash.band_rows) ** minhash.bands <= 5e-6
    with pytest.raises(ValueError, match="too few"):
        MinHash(0.2, hashes=8)
