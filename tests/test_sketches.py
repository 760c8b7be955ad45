"""Tests that approximate aggregates match the exact results within their error bounds."""

import math

import pytest

from arpent.operators import sketches as operators
from arpent.queries import sketches
from arpent.queries.common_sql import DATED_SALES, flats, with_department
from tests.support import run_sql, to_sorted_tuples


def with_national_rollup(relation: str) -> str:
    return (
        f"(FROM {relation} UNION ALL SELECT * REPLACE ('ALL' AS dept) FROM {relation})"
    )


def test_quantile_rank_error_is_within_one_thousandth(spark, any_data_dir):
    sql = f"SELECT snapshot_year, dept, list_sort(list(prix_m2)) FROM {with_national_rollup(flats('mutations'))} GROUP BY ALL"
    estimates = to_sorted_tuples(sketches.approx_price_quantiles(spark, any_data_dir))
    groups = to_sorted_tuples(run_sql(any_data_dir, sql))
    for (*key, row_count, p05, p50, p95), (*expected_key, prices) in zip(
        estimates, groups, strict=True
    ):
        assert (key, row_count) == (expected_key, len(prices))
        for quantile, estimate in ((0.05, p05), (0.5, p50), (0.95, p95)):
            low = math.floor((quantile - 0.001) * row_count) - 1
            high = math.ceil((quantile + 0.001) * row_count)
            assert prices[max(low, 0)] <= estimate <= prices[min(high, row_count - 1)]


def test_quantile_error_bound_holds_across_many_partitions(spark):
    row_count = 2_000_000
    sales = spark.range(row_count, numPartitions=40).selectExpr(
        "2023 AS snapshot_year",
        "'75' AS dept",
        f"double(id * 7919 % {row_count}) AS prix_m2",
    )
    for row in operators.approx_price_quantiles(sales).collect():
        assert (row.p05, row.p50, row.p95) == pytest.approx(
            (0.05 * row_count, 0.5 * row_count, 0.95 * row_count), abs=0.001 * row_count
        )


def test_distinct_counts_are_within_five_percent(spark, any_data_dir):
    exact_sql = f"""
        SELECT snapshot_year, dept, count(*), count(DISTINCT id_mutation), count(DISTINCT id_parcelle)
        FROM {with_national_rollup(with_department("mutations"))} GROUP BY ALL"""
    estimates = to_sorted_tuples(
        sketches.approx_distinct_sales_and_parcels(spark, any_data_dir)
    )
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(any_data_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "2023 AS snapshot_year",
        "string(int(log2(id + 1))) AS dept",
        "id AS id_mutation",
        "string(NULL) AS id_parcelle",
    )
    baseline_counts, counts_with_duplicates = (
        to_sorted_tuples(
            operators.approx_distinct_counts(input_df),
            "dept",
            "nb_mutations",
            "nb_parcelles",
        )
        for input_df in (df, df.union(df).repartition(7))
    )
    assert baseline_counts == counts_with_duplicates
    assert baseline_counts[-1] == ("ALL", pytest.approx(300_000, rel=0.02), 0)


def test_merged_sketches_estimate_lower_median_within_half_a_percent(
    spark, any_data_dir
):
    exact_sql = f"""
        SELECT dept, annee, count(*), count(DISTINCT (code_postal, mois)), quantile_disc(prix_m2, 0.5)
        FROM {DATED_SALES} GROUP BY ALL"""
    estimates = to_sorted_tuples(
        sketches.merge_monthly_price_sketches(spark, any_data_dir)
    )
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(any_data_dir, exact_sql)), strict=True
    ):
        assert estimate == (*expected[:4], pytest.approx(expected[4], rel=0.005))


def test_price_sketch_bin_count_is_bounded(spark):
    sales = spark.range(1_000_000).selectExpr(
        "'75015' AS code_postal",
        "2023 AS annee",
        "1 AS mois",
        "1000 + id / 112 AS prix_m2",
    )
    bins = operators.monthly_price_sketches(sales).first().bins
    assert len(bins) <= 232
    assert sum(bins.values()) == 1_000_000
