import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm import embedding_dedup
from arpent.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.support import reference_connected_components
from tests.support import make_df, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def pairwise_cosine_similarity(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@given(st.integers(0, 1000), st.sampled_from([2, 64, 1500]))
def test_upper_bound_never_prunes_pair_at_threshold(seed, dimension):
    # A heavy-tailed distribution yields a few large components, increasing the quantisation error of the rest.
    pair = np.random.default_rng(seed).standard_cauchy((2, dimension))
    assert list(
        find_candidate_pairs(
            quantise(pair[:1]),
            quantise(pair[1:]),
            pairwise_cosine_similarity(pair)[0, 1],
        )
    )


@given(st.integers(0, 1000), st.sampled_from([1, 2, 64, 1500]))
def test_lower_bound_never_confirms_pair_below_threshold(seed, dimension):
    pair = np.random.default_rng(seed).standard_cauchy((2, dimension))
    candidates = find_candidate_pairs(
        quantise(pair[:1]),
        quantise(pair[1:]),
        pairwise_cosine_similarity(pair)[0, 1] + 1e-12,
    )
    assert not any(is_confirmed.any() for _, _, is_confirmed in candidates)


def test_bounds_confirm_all_pairs_in_dense_cluster():
    rng = np.random.default_rng(0)
    cluster = quantise(rng.normal(size=64) + rng.normal(scale=0.05, size=(200, 64)))
    assert [
        (is_candidate.sum(), is_confirmed.sum())
        for _, is_candidate, is_confirmed in find_candidate_pairs(
            cluster, cluster, 0.95
        )
    ] == [(199, 199)] * 200


def test_pairs_near_threshold_are_verified_at_full_precision():
    above, below = 0.95 + 1e-12, 0.95 - 1e-12
    rows = [
        (0, [1.0, 0.0]),
        (1, [above, math.sqrt(1 - above**2)]),
        (2, [below, -math.sqrt(1 - below**2)]),
    ]
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert (
        to_sorted_tuples(
            find_near_duplicate_vectors(make_df(SCHEMA, rows)), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"block_rows": 40}, {"block_rows": 3}, {"block_rows": 40, "max_miss": 1e-6}],
    ids=str,
)
def test_links_match_brute_force_at_any_block_size_and_with_routing(options):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(5, 24)).repeat(40, axis=0) + rng.normal(
        scale=0.27, size=(200, 24)
    )
    matrix = rng.permutation(
        np.vstack(
            [clustered, clustered[:30], 3 * clustered[:5], rng.normal(size=(60, 24))]
        )
    )
    adjacency = (pairwise_cosine_similarity(matrix) >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert (np.abs(pairwise_cosine_similarity(matrix) - 0.95) < 0.001).sum() > 20

    result_df = find_near_duplicate_vectors(
        make_df(SCHEMA, list(enumerate(matrix.tolist()))), **options
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_dense_cluster_skips_full_precision_shuffle_and_emits_each_vector_once_per_panel(
    monkeypatch,
):
    original_screen_tiles = embedding_dedup._screen_tiles
    results = []

    def spy_screen_tiles(*args):
        results.extend(original_screen_tiles(*args))
        return results

    monkeypatch.setattr(embedding_dedup, "_screen_tiles", spy_screen_tiles)
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=64) + rng.normal(scale=0.05, size=(600, 64))
    result_df = find_near_duplicate_vectors(
        make_df(SCHEMA, list(enumerate(cluster.tolist()))), block_rows=20
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (vec_id, 599, 0, vec_id == 0) for vec_id in range(600)
    ]
    confirmed_df, candidates_df = results
    # With the session's 8 partitions, the 30 blocks are grouped into 6 panels.
    assert (confirmed_df.count(), candidates_df.count()) == (600 * 6, 0)


def test_invalid_vectors_and_mismatched_dimensions_have_no_links():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = list(
        enumerate(
            [
                [1.0, 1.0],
                [1e300, 1e300],
                [1e-310, 1e-310],
                [1.0, 1.0, 0.0],
                *invalid_vectors,
            ]
        )
    )
    expected = [
        (vec_id, 2, 0, vec_id == 0) if vec_id < 3 else (vec_id, 0, vec_id, True)
        for vec_id, _ in rows
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicate_vectors(make_df(SCHEMA, rows)), *RESULT_COLUMNS
        )
        == expected
    )


def test_links_duplicate_rows_but_not_null_ids():
    rows = [(2, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [1.0, 0.01]), (None, [1.0, 0.0])]
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicate_vectors(make_df(SCHEMA, rows)), *RESULT_COLUMNS
        )
        == expected
    )
