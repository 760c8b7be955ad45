"""Tests for aggregating rows into sales: edge cases, shuffles and skew handling. All data is synthetic."""

import math
import re
from datetime import date

from arpent.operators.sales import collapse_sales
from arpent.operators.skew import MAX_GROUP_ROWS_SETTING
from arpent.schemas import MUTATIONS
from tests.support import get_final_plan, make_apartment_sale, make_df, to_sorted_tuples


def test_deduplicates_rows_with_nulls_nans_and_signed_zeros(any_group_size):
    rows = [
        *(
            make_apartment_sale(id_parcelle=parcel, lot_numero=lot)
            for lot in ("1", None)
            for parcel in ("B", None, "A", "")
        ),
        *(
            make_apartment_sale(
                id_mutation=2, valeur_fonciere=price, longitude=math.nan
            )
            for price in (math.nan, None, math.inf)
        ),
        *(
            make_apartment_sale(
                id_mutation=3, valeur_fonciere=-0.0, latitude=zero, id_parcelle="B"
            )
            for zero in (0.0, -0.0)
        ),
        *(
            make_apartment_sale(
                id_mutation=None, valeur_fonciere=price, id_parcelle="B"
            )
            for price in (100, 200)
        ),
        {"id_mutation": 4},
    ]
    actual = to_sorted_tuples(collapse_sales(make_df(MUTATIONS, rows * 2)))
    sale_date = date(2023, 1, 10)
    assert actual == [
        (None, 2, 1, sale_date, 200, True, 2, 100, 2),
        (1, 8, 3, sale_date, 500_000, False, 8, 400, 1250),
        (2, 3, 0, sale_date, None, False, 3, 150, None),
        (3, 1, 1, sale_date, 0, False, 1, 50, None),
        (4, 1, 0, None, None, False, 0, None, None),
    ]
    assert math.copysign(1, actual[3][4]) == 1


def test_rows_differing_in_any_column_are_not_deduplicated():
    value_by_type = {
        "int": 7,
        "double": 7.0,
        "string": "other",
        "date": date(2020, 2, 2),
    }
    rows = [
        make_apartment_sale(**{name: value_by_type[dtype]})
        for name, dtype in MUTATIONS.columns.items()
        if name != "id_mutation"
    ]
    assert to_sorted_tuples(
        collapse_sales(make_df(MUTATIONS, [make_apartment_sale(), *rows])), "nb_lignes"
    ) == [(len(rows) + 1,)]


def test_empty_input_returns_no_rows():
    assert collapse_sales(make_df(MUTATIONS, [])).collect() == []


def test_shuffles_once_and_scales_partitions_with_row_count(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    rows = [
        make_apartment_sale(id_mutation=n // 2, id_parcelle=str(n))
        for n in range(200 * spark.sparkContext.defaultParallelism)
    ]
    plan = get_final_plan(collapse_sales(make_df(MUTATIONS, rows)))
    assert plan.count("Exchange") == 1
    assert (
        int(re.search(r"hashpartitioning\(id_mutation#\w+, (\d+)\)", plan)[1])
        >= len(rows) / 100
    )


def test_skewed_sale_is_excluded_from_repartition_by_sale_id(
    spark, configure, monkeypatch
):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    raw_df = make_df(
        MUTATIONS,
        [
            make_apartment_sale(
                id_mutation=min(n, 2), lot_numero=str(n), id_parcelle=str(n % 3)
            )
            for n in range(500)
        ],
    )
    original_repartition = type(raw_df).repartition
    repartitioned_keys = []

    def record_and_repartition(df, *args):
        repartitioned_keys.extend(to_sorted_tuples(df, "id_mutation"))
        return original_repartition(df, *args)

    monkeypatch.setattr(type(raw_df), "repartition", record_and_repartition)
    actual = to_sorted_tuples(
        collapse_sales(raw_df), "id_mutation", "nb_lignes", "nb_parcelles"
    )
    assert actual == [(0, 1, 1), (1, 1, 1), (2, 498, 3)]
    assert repartitioned_keys == [(0,), (1,)]
