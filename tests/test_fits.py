"""Deterministic fits and iterative algorithms, checked against NumPy reference implementations."""

from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from arpent.models.regression import fit_hedonic_regression, find_trend_breakpoints
from arpent.models.repeat_sales import fit_repeat_sales_index
from arpent.operators.cleaning import filter_dated_sales, with_postal_code_and_dept
from arpent.queries import models, sales
from arpent.queries.common_sql import DATED_SALES, PRICED_SALES, flats
from arpent.queries.sales_sql import REPEAT_SALE_PAIRS
from arpent.schemas import MUTATIONS, STORED_SALES
from tests.support import (
    make_apartment_sale,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_input,
)


def close(*values: float) -> tuple:
    return tuple(pytest.approx(value, rel=1e-8) for value in values)


def reference_trimmed_fits(data_dir) -> list[tuple]:
    results = []
    sql = f"SELECT code_postal, list(prix_m2) FROM {PRICED_SALES} GROUP BY ALL"
    for code, values in to_sorted_tuples(run_sql(data_dir, sql)):
        prices, iterations = np.array(values), 0
        while (
            is_outlier := np.abs(np.log(prices) - np.log(prices).mean())
            > 3 * np.log(prices).std() + 1e-6
        ).any():
            prices = prices[~is_outlier]
            iterations = iterations + 1
        results.append(
            (
                code,
                len(values),
                len(prices),
                iterations,
                *close(prices.mean(), prices.min(), prices.max()),
            )
        )
    return results


def test_outlier_trimming_matches_reference(spark, any_data_dir):
    assert to_sorted_tuples(
        sales.trim_outliers_until_stable(spark, any_data_dir)
    ) == reference_trimmed_fits(any_data_dir)


def test_outlier_trimming_iterates_until_convergence(spark, tmp_path, any_group_size):
    amounts = {
        "layers": [*range(400_000, 430_000, 500), 1e12, 1e8, 3e6, 700_000, 1],
        "equal": [333_333.33] * 40,
        "copies": [500_000] * 60 + [500_001, 499_999, 510_000, 9e6],
        None: [*range(1000, 1040), 1e9],
        "single": [5],
        "unpriced": [0, None],
    }
    rows = [
        make_apartment_sale(code_postal=code, valeur_fonciere=amount)
        for code, values in amounts.items()
        for amount in values
    ]
    write_input(tmp_path, STORED_SALES, rows)
    expected = reference_trimmed_fits(tmp_path)
    assert max(result[3] for result in expected) >= 3
    assert (
        to_sorted_tuples(sales.trim_outliers_until_stable(spark, str(tmp_path)))
        == expected
    )


def test_hedonic_regression(spark, any_data_dir):
    sql = f"""
        SELECT dept,
            list([1, ln(surface_reelle_bati / 50), (date_mutation - DATE '2023-01-01') / 365.25, ln(valeur_fonciere)])
        FROM {flats("mutations")} WHERE dept NOT NULL AND date_mutation NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    expected = []
    for dept, rows in to_sorted_tuples(run_sql(any_data_dir, sql)):
        intercept, area_coef, time_coef = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )[0]
        expected.append(
            (
                dept,
                len(rows),
                *close(np.exp(intercept), 2**area_coef, np.exp(time_coef)),
            )
        )
    assert expected
    assert (
        to_sorted_tuples(models.hedonic_price_regression(spark, any_data_dir))
        == expected
    )


def test_hedonic_regression_skips_rank_deficient_departments():
    constant_area = [
        make_apartment_sale(code_postal="01000", date_mutation=date(2023, 1, day))
        for day in range(1, 31)
    ]
    constant_date = [
        make_apartment_sale(code_postal="02000", surface_reelle_bati=area)
        for area in range(20, 50)
    ]
    collinear = [
        make_apartment_sale(surface_reelle_bati=33),
        make_apartment_sale(surface_reelle_bati=71, date_mutation=date(2020, 5, 17)),
    ] * 20
    sales_df = with_postal_code_and_dept(
        make_df(MUTATIONS, constant_area + constant_date + collinear)
    )
    assert fit_hedonic_regression(sales_df, date(2023, 1, 1)).isEmpty()


def test_trend_breakpoints_match_reference(spark, any_data_dir):
    monthly_sql = f"""
        SELECT dept, t, count(*) AS n, ln(median(prix_m2)) AS y FROM {DATED_SALES} WHERE dept NOT NULL GROUP BY ALL"""
    series_sql = f"SELECT dept, list([t, n, y] ORDER BY t) FROM ({monthly_sql}) GROUP BY dept HAVING count(*) > 12"
    expected = []
    for dept, points in to_sorted_tuples(run_sql(any_data_dir, series_sql)):
        t, weight, y = np.array(points).T
        fits = {}
        for k in t[6:-6]:
            design = np.column_stack(
                [np.ones_like(t), np.minimum(t - k, 0), np.maximum(t - k, 0)]
            )
            fits[int(k)] = np.linalg.lstsq(
                design * np.sqrt(weight)[:, None], y * np.sqrt(weight)
            )[:2]
        month = min(fits, key=lambda k: fits[k][1])
        expected.append(
            (
                dept,
                date(month // 12, month % 12 + 1, 1),
                *close(*np.exp(12 * fits[month][0][1:])),
            )
        )
    assert expected
    assert (
        to_sorted_tuples(models.market_turning_points(spark, any_data_dir)) == expected
    )


def test_constant_growth_selects_earliest_breakpoint():
    months = [date(2020 + i // 12, i % 12 + 1, 5) for i in range(20)]
    doubling_sales = [
        make_apartment_sale(date_mutation=day, valeur_fonciere=2**i)
        for i, day in enumerate(months)
    ]
    breakpoints_df = find_trend_breakpoints(
        filter_dated_sales(make_df(STORED_SALES, doubling_sales))
    )
    assert to_sorted_tuples(breakpoints_df) == [
        ("75", date(2020, 7, 1), *close(4096, 4096))
    ]


def test_repeat_sales_index(spark, data_dir):
    sql = f"SELECT date_mutation - days_held::INT, date_mutation, ln(price_ratio) FROM ({REPEAT_SALE_PAIRS})"
    resales = to_sorted_tuples(run_sql(data_dir, sql))
    pairs = [
        (*((day.year, (day.month + 2) // 3) for day in days), log_return)
        for *days, log_return in resales
    ]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    counts = Counter(quarter for pair in pairs for quarter in pair[:2])
    quarters = sorted(counts)
    design = [
        [(quarter == sold) - (quarter == bought) for quarter in quarters[1:]]
        for bought, sold, _ in pairs
    ]
    coefs = [0, *np.linalg.lstsq(design, [log_return for _, _, log_return in pairs])[0]]
    expected = [
        (*quarter, counts[quarter], *close(100 * np.exp(coef)))
        for quarter, coef in zip(quarters, coefs)
    ]
    assert to_sorted_tuples(models.repeat_sales_index(spark, data_dir)) == expected


def test_repeat_sales_index_starts_at_100_in_each_connected_component():
    def fit_index(*resales: tuple) -> list[tuple]:
        rows = [(sold, (sold - bought).days, ratio) for bought, sold, ratio in resales]
        return to_sorted_tuples(
            fit_repeat_sales_index(
                make_df("date_mutation date, days_held int, price_ratio double", rows)
            )
        )

    q1, q2, q3, q4 = (date(2020, month, 1) for month in (1, 4, 7, 10))
    next_year = date(2021, 1, 1)
    assert fit_index((q1, date(2020, 3, 31), 5)) == []
    assert fit_index((q1, q4, 2), (q3, q4, 4), (q2, next_year, 3)) == [
        (2020, 1, 1, *close(100)),
        (2020, 2, 1, *close(100)),
        (2020, 3, 1, *close(50)),
        (2020, 4, 2, *close(200)),
        (2021, 1, 1, *close(300)),
    ]


def test_repeat_sales_index_handles_long_chain_of_quarters():
    quarter_starts = [date(1600 + i // 4, i % 4 * 3 + 1, 1) for i in range(6000)]
    resales = [
        (sold, (sold - bought).days, 1.001) for bought, sold in pairwise(quarter_starts)
    ]
    index_df = fit_repeat_sales_index(
        make_df("date_mutation date, days_held int, price_ratio double", resales)
    )
    assert [row[-1] for row in to_sorted_tuples(index_df)] == pytest.approx(
        100 * 1.001 ** np.arange(6000), rel=1e-8
    )
