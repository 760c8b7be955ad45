from collections import Counter

import pytest

from arpent.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import generate_text
from tests.support import make_df, to_sorted_tuples

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_ten_word_documents(counts_by_source: dict[str | None, int]):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return make_df(
        SCHEMA,
        [
            (index, generate_text(10, index), source)
            for index, source in enumerate(sources)
        ],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    # Of the 1000-word budget, source a would get 500 but is capped at 30. Source b would then get 388 but is
    # capped at 300. The remainder is split 2:1 between c and the null source.
    docs_df = make_ten_word_documents({"a": 1, "b": 10, "c": 30, None: 59})
    plan_pdf = (
        plan_mix(
            docs_df, make_df(WEIGHTS_SCHEMA, [("a", 5), ("b", 2), ("c", 2), (None, 1)])
        )
        .toPandas()
        .fillna("null")
    )
    by_source = plan_pdf.groupby("source")
    assert by_source["target"].first().to_dict() == pytest.approx(
        {"a": 30, "b": 300, "c": 1340 / 3, "null": 670 / 3}
    )
    assert by_source["copies"].sum().to_dict() == {"a": 3, "b": 30, "c": 45, "null": 22}
    assert by_source["copies"].agg(set).to_dict() == {
        "a": {3},
        "b": {3},
        "c": {1, 2},
        "null": {0, 1},
    }


def test_excludes_unweighted_or_empty_sources_and_allows_unused_budget():
    docs_df = make_ten_word_documents({"a": 2, "unlisted": 20, "zero": 5, "unset": 5})
    docs_df = docs_df.union(make_df(SCHEMA, [(99, None, "empty")]))
    weights_df = make_df(
        WEIGHTS_SCHEMA,
        [("a", 1), ("a", 1), ("zero", 0), ("unset", None), ("empty", 9), ("absent", 4)],
    )
    assert Counter(to_sorted_tuples(mix_sources(docs_df, weights_df), "doc_id")) == {
        (0,): 3,
        (1,): 3,
    }


def test_sample_depends_on_seed_but_not_partitioning_or_max_group_rows(configure):
    docs_df = make_ten_word_documents({"a": 60, "b": 20})
    weights_df = make_df(WEIGHTS_SCHEMA, [("a", 1), ("b", 1)])
    baseline = to_sorted_tuples(mix_sources(docs_df, weights_df))
    assert to_sorted_tuples(mix_sources(docs_df, weights_df, seed=1)) != baseline
    configure("spark.arpent.maxGroupRows", 1)
    assert to_sorted_tuples(mix_sources(docs_df.repartition(7), weights_df)) == baseline


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last():
    docs_df = make_ten_word_documents(
        {"b": 1, None: 2, "é": 1, "B": 3, "": 1, "b10": 1, "b2": 1}
    )
    expected = {"": 5, "B": 2, "b": 1, "b10": 5, "b2": 2, "é": 1, None: 5}
    assert dict(to_sorted_tuples(assign_cyclic_weights(docs_df, (5, 2, 1)))) == expected
