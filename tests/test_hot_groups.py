"""Skew-handling operators that spread large groups across tasks, checked against brute-force results."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arpent.operators import skew
from arpent.operators.components import connected_components
from arpent.operators.merge import get_latest_per_key, upsert_by_key
from arpent.operators.ordered import OrderedGroups
from arpent.operators.quantiles import _snap_to_brackets, aggregate_with_quantiles
from arpent.scratch import materialize
from tests.support import get_final_plan, make_df, records_read, to_sorted_tuples

FRACTIONS = {"lowest": 0.0, "p10": 0.1, "median": 0.5, "p75": 0.75, "highest": 1.0}


def assert_quantiles_match_numpy(rows: list[tuple]) -> None:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None or math.isnan(value) else [value]
    result = aggregate_with_quantiles(
        make_df("key string, value double", rows), ["key"], "value", FRACTIONS
    ).collect()
    assert len(result) == len(groups)
    for key, *quantiles in result:
        if groups[key]:
            assert quantiles == pytest.approx(
                np.quantile(groups[key], list(FRACTIONS.values())), rel=1e-13, abs=1e-9
            )
        else:
            assert quantiles == [None] * len(FRACTIONS)


def test_quantiles_match_numpy_on_edge_cases(any_group_size):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(9, 1) for _ in range(3000)],
        "copies": [7.5] * 500 + [1, 9],
        "nearly equal": [10_000 + rng.random() * 1e-7 for _ in range(400)],
        "two far values": [-1e9, 1e9] * 50,
        "around zero": [-0.0, 0.0, -2, 2, 1e-300, None, math.nan] * 3,
        "single": [4],
        "missing": [None, math.nan] * 4,
        None: list(range(10)),
    }
    assert_quantiles_match_numpy(
        [(key, value) for key, values in groups.items() for value in values]
    )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.floats(-1e5, 1e5) | st.none()),
        min_size=20,
    )
)
def test_bracketed_quantiles_match_numpy_on_arbitrary_values(configure, rows):
    configure(skew.MAX_GROUP_ROWS_SETTING, 2)
    assert_quantiles_match_numpy(rows)


def test_weighted_quantiles_match_repeated_rows(any_group_size):
    weighted_rows = [("a", float(value), value % 7 + 1) for value in range(50)]
    df = make_df("key string, value double, copies bigint", weighted_rows)
    (result,) = aggregate_with_quantiles(
        df, ["key"], "value", FRACTIONS, weight="copies"
    ).collect()
    repeated_values = [
        value for _, value, weight in weighted_rows for _ in range(weight)
    ]
    assert list(result[1:]) == pytest.approx(
        np.quantile(repeated_values, list(FRACTIONS.values()))
    )


def test_bracketing_reduces_cardinality_of_large_groups(spark, configure):
    configure(skew.MAX_GROUP_ROWS_SETTING, 100)
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "10000 + id / 1e6 AS _value", "1L AS _weight"
    )
    cardinality_df = (
        _snap_to_brackets(df, ["key"], [0.5])
        .groupBy("key")
        .agg(F.count_distinct("_value"))
    )
    assert all(count <= 200 for _, count in cardinality_df.collect())


def test_ordered_groups_match_sequential_scan(any_group_size):
    rng = random.Random(2)
    # Non-null values are sparse, so they must be forward-filled across entire slices.
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            position,
            position if position % 170 == 9 else None,
        )
        for position in range(600)
    ]
    groups = OrderedGroups.of(
        make_df("key string, at int, value int", rows), ["key"], ["at"]
    )
    result = (
        groups.with_previous("previous", "value")
        .with_running_total("total", "value")
        .with_rank("rank")
    )

    expected, seen = set(), defaultdict(list)
    for key, position, value in rows:
        non_null = [previous for previous in seen[key] if previous is not None]
        expected.add(
            (
                key,
                position,
                value,
                non_null[-1] if non_null else None,
                sum(non_null) + (value or 0),
                len(seen[key]) + 1,
            )
        )
        seen[key].append(value)
    assert set(to_sorted_tuples(result.to_frame())) == expected


def test_only_skewed_groups_are_materialized_and_slice_size_is_bounded(
    spark, configure
):
    configure(skew.MAX_GROUP_ROWS_SETTING, 200)
    groups = OrderedGroups.of(
        spark.range(8000).selectExpr("IF(id < 7000, -1, id % 10) AS key", "id"),
        ["key"],
        ["id"],
    )
    assert (
        max(
            row["count"]
            for row in groups.rows.groupBy("key", "_slice").count().collect()
        )
        < 300
    )
    written_df = spark.read.schema("key long, id long").parquet(
        *groups.rows.inputFiles()
    )
    assert to_sorted_tuples(
        written_df.filter("id IS NOT NULL").groupBy("key").count()
    ) == [(-1, 7000)]


@pytest.mark.parametrize(("limit", "scans"), [(200_000, 1), (1000, 2)])
def test_exact_quantiles_scan_source_once_or_twice_for_large_groups(
    spark, configure, limit, scans
):
    configure(skew.MAX_GROUP_ROWS_SETTING, limit)
    df = materialize(
        spark.range(400_000).selectExpr(
            "int(id % 7 = 0) AS key", "exp(9 + randn(1) / 3) AS value"
        )
    )
    with records_read() as metrics:
        aggregate_with_quantiles(df, ["key"], "value", FRACTIONS).collect()
    assert metrics.records // 400_000 == scans


def test_lookup_join_splits_skewed_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, NULL, id % 97) AS key", "id"
    )
    joined_df = skew.join_lookup(df, df.groupBy("key").count(), ["key"], "inner")
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == 30_000


def test_broadcast_if_small_respects_row_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def is_broadcast(row_count: int) -> bool:
        return "Broadcast" in get_final_plan(
            spark.range(9).join(
                skew.broadcast_if_small(spark.range(9), row_count), "id"
            )
        )

    assert is_broadcast(skew.MAX_BROADCAST_ROWS)
    assert not is_broadcast(skew.MAX_BROADCAST_ROWS + 1)


def test_connected_components_on_chain_star_and_isolated_edges():
    rng = random.Random(3)
    chain = rng.sample(range(500), 500)
    star = range(1000, 1300)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 1150) for leaf in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df("a int, b int", [*edges, (None, 1)])
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [set(chain), set(star), {2000, 2001}]
    assert all(label in nodes for label, nodes in members.items())


def test_latest_per_key_returns_latest_row_with_preserved_columns_from_earliest():
    df = make_df(
        "key string, at int, kept int, value int",
        [("a", None, 1, 5), ("a", 2, 3, None), (None, 1, 4, 6)],
    )
    assert to_sorted_tuples(
        get_latest_per_key(df, ["key"], ["at"], preserve=["kept"])
    ) == [(None, 1, 4, 6), ("a", 2, 1, None)]


def test_upsert_ignores_stale_versions():
    target_df = make_df(
        "key string, at int, value int", [("a", 5, 1), ("b", None, 1), ("c", 5, 1)]
    )
    updates_df = make_df(
        "key string, at int, value int",
        [("a", 4, 2), ("b", 1, 2), ("c", 7, 3), ("c", 6, 2)],
    )
    assert to_sorted_tuples(
        upsert_by_key(target_df, updates_df, ["key"], version=["at"])
    ) == [("a", 5, 1), ("b", 1, 2), ("c", 7, 3)]
