"""Tests for trailing medians: correctness against a brute-force reference, and shuffle cost. All data is synthetic."""

import math
import random
import statistics

import pytest

from arpent.operators.skew import MAX_GROUP_ROWS_SETTING
from arpent.operators.trailing import trailing_year_prices
from arpent.scratch import materialize
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_final_plan,
    make_df,
    records_read,
)

SALES = "code_postal string, annee int, mois int, prix_m2 double"
RESULT_SCHEMA = (
    "code_postal string, annee int, mois int, nb_transactions long, nb_12m long, "
    "prix_m2_median_12m double, prix_m2_moyen_12m double"
)


def brute_force_trailing_stats(rows: list[tuple]) -> list[tuple]:
    expected = []
    for postal_code, year, month in {row[:3] for row in rows}:
        window = [
            price
            for c, y, m, price in rows
            if c == postal_code and 0 <= (year - y) * 12 + month - m < 12
        ]
        non_null_prices = [price for price in window if price is not None]
        valid_prices = [price for price in non_null_prices if not math.isnan(price)]
        median = statistics.median(valid_prices) if valid_prices else None
        mean = sum(non_null_prices) / len(window) if non_null_prices else None
        monthly_count = sum(row[:3] == (postal_code, year, month) for row in rows)
        expected.append(
            (postal_code, year, month, monthly_count, len(window), median, mean)
        )
    return expected


@pytest.mark.parametrize("limit", [200_000, 500])
def test_trailing_prices_match_brute_force_with_skew_and_edge_cases(configure, limit):
    configure(MAX_GROUP_ROWS_SETTING, limit)
    rng = random.Random(4)
    price_generators = {
        "busy": lambda month: [
            rng.lognormvariate(8 + month / 50, 0.3) for _ in range(30)
        ],
        "jumping": lambda month: [
            rng.uniform(1, 9) * 10 ** (month // 11) for _ in range(rng.randint(1, 12))
        ],
        "far apart": lambda month: [
            rng.uniform(1, 99) + month for _ in range(20 + month) if month % 11 == 0
        ],
        "copies": lambda month: rng.choices([0.1, 0.2, 0.3], k=5) * 2,
        "missing": lambda month: [None, None, *(rng.random() for _ in range(month % 9))]
        + [math.nan] * (month == 20),
        "": lambda month: [rng.uniform(1, 9) for _ in range(rng.choice([0, 0, 1, 2]))],
        None: lambda month: [rng.uniform(1, 9) for _ in range(6)],
    }
    rows = [
        (postal_code, 2020 + month // 12, month % 12 + 1, price)
        for postal_code, generate_prices in price_generators.items()
        for month in range(36)
        for price in generate_prices(month)
    ]
    assert_same_rows(
        trailing_year_prices(make_df(SALES, rows)),
        make_arrow_table(RESULT_SCHEMA, brute_force_trailing_stats(rows)),
    )


def test_empty_input_returns_no_rows():
    assert trailing_year_prices(make_df(SALES, [])).collect() == []


def generate_bulk_sales(spark, postal_code_expr: str):
    year_month_exprs = ("int(2020 + id % 3) AS annee", "int(id DIV 3 % 12 + 1) AS mois")
    df = spark.range(60_000).selectExpr(
        f"string({postal_code_expr}) AS code_postal",
        *year_month_exprs,
        "exp(8 + randn(1) / 3) AS prix_m2",
    )
    return materialize(df)


def test_prices_are_shuffled_once_before_exploding_into_windows(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 5000)
    plan = get_final_plan(
        trailing_year_prices(generate_bulk_sales(spark, "id DIV 1000"))
    )
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_skewed_postal_code_does_not_inflate_shuffle_for_other_keys(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 5000)
    sales = generate_bulk_sales(spark, "greatest(id DIV 1000, 5)")
    with records_read() as metrics:
        trailing_year_prices(sales).collect()
    # Must cost less than shuffling every 8-byte price once for each of its 12 windows.
    assert metrics.moved_bytes < 60_000 * 8 * 12
