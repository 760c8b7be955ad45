import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm.components import UnionFind, find_star_components
from tests.llm.support import reference_connected_components
from tests.support import make_df, to_sorted_tuples

_SHUFFLED = random.Random(1).sample(range(-50, 50), 100)
GRAPHS = {
    "chain": list(zip(_SHUFFLED, _SHUFFLED[1:])),
    "star around its largest node": [(99, leaf) for leaf in range(40)],
    "sparse": [
        (random.Random(seed).randrange(90), random.Random(seed + 100).randrange(90))
        for seed in range(60)
    ],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(name):
    edges = GRAPHS[name]
    expected = reference_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    actual = to_sorted_tuples(
        find_star_components(make_df("a long, b long", [*edges, (None, 1)]))
    )
    assert actual == [(node, root) for node, root in expected.items() if node != root]


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=15),
        max_size=3,
    )
)
def test_batched_union_find_matches_reference(batches):
    union_find = UnionFind(20)
    for pairs in batches:
        union_find.join_pairs(*np.array(pairs, int).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots.tolist())) == reference_connected_components(
        range(20), sum(batches, [])
    )
