import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions import formatting, geo, numbers, periods, postal, text
from arpent.rules import LYON, City
from tests.support import make_df


def evaluate(column: Column, schema: str, *rows: object) -> list:
    df = make_df(schema, [row if isinstance(row, tuple) else (row,) for row in rows])
    return [row[0] for row in df.select(column).collect()]


def assert_evaluates_to(column: Column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(column, schema, *cases))) == cases


def test_normalize_postal_code_strips_decimals_and_pads_without_truncating():
    cases = {
        "75008.0": "75008",
        "1450": "01450",
        "750011": "750011",
        "": "00000",
        "1.2.3": "00001",
        None: None,
    }
    assert_evaluates_to(postal.normalize_postal_code(), "code_postal string", cases)
    assert_evaluates_to(
        postal.normalize_postal_code(postal.normalize_postal_code()),
        "code_postal string",
        cases,
    )


def test_postal_code_and_department_parsing_require_ascii_digits():
    invalid_codes = dict.fromkeys(
        ["７５０１５", "+7501", "75015 ", "75015\n", "1234567890", "CEDEX", None]
    )
    assert_evaluates_to(
        postal.postal_code_to_int(),
        "code_postal string",
        {"01450": 1450, "075015": 75015, **invalid_codes},
    )
    departments = {
        "01450": "01",
        "75 015": "75",
        "2A004": None,
        "７５": None,
        "7": None,
    }
    assert_evaluates_to(postal.department(), "code_postal string", departments)


def test_converts_between_districts_and_postal_codes():
    assert_evaluates_to(
        postal.district_from_postal(), "code_postal string", {"75001": 1, "75020": 20}
    )
    assert_evaluates_to(
        postal.district_from_postal(city=LYON), "code_postal string", {"69009": 9}
    )
    assert_evaluates_to(
        postal.postal_from_district(),
        "arrondissement int",
        {1: "75001", 20: "75020", None: None},
    )
    assert_evaluates_to(
        postal.postal_from_district(city=City(6000, 3)),
        "arrondissement int",
        {3: "06003"},
    )


def test_price_per_m2_is_null_for_zero_area():
    cases = {
        (500_000, 50): 10_000.0,
        (1, 3): 1 / 3,
        (500_000, 0): None,
        (None, 50): None,
    }
    assert_evaluates_to(
        numbers.price_per_m2(),
        "valeur_fonciere decimal(15,2), surface_reelle_bati decimal(10,2)",
        cases,
    )


def test_ties_round_away_from_zero_despite_floating_point_error():
    assert_evaluates_to(
        numbers.round_half_up("x"),
        "x double",
        {1.005: 1.01, 1.00499999999: 1.01, -1.005: -1.01, 1.0049: 1.0},
    )
    assert_evaluates_to(
        numbers.round_half_up("x", 0), "x double", {10.5: 11.0, 11.5: 12.0}
    )


def test_non_finite_values_become_null():
    values = (1.5, math.nan, math.inf, None)
    assert evaluate(numbers.nan_to_null("x"), "x double", *values) == [
        1.5,
        None,
        math.inf,
        None,
    ]
    assert evaluate(numbers.finite_or_null("x"), "x double", *values) == [
        1.5,
        None,
        None,
        None,
    ]


def test_percent_change_rounds_ties_exactly():
    cases = {
        (10_200.40, 10_000): Decimal("2.00"),
        (10_200.50, 10_000): Decimal("2.01"),
        (9_799.50, 10_000): Decimal("-2.01"),
        (50, 0): None,
    }
    assert_evaluates_to(
        numbers.percent_change("a", "b"), "a decimal(10,2), b decimal(10,2)", cases
    )


def test_month_numbers_round_trip_across_years():
    dates_df = make_df(
        "date_mutation date", [(date(2022, 12, 31),), (date(2023, 1, 1),)]
    )
    months_df = dates_df.withColumns(periods.year_and_month()).select(
        periods.month_number().alias("month")
    )
    december, january = months_df.withColumns(
        periods.split_month_number("month")
    ).collect()
    assert january.month - december.month == 1
    assert (december[1:], january[1:]) == ((2022, 12), (2023, 1))


def test_audit_timestamp_is_not_shifted_by_dst():
    time_in_paris_dst_gap = datetime(2023, 3, 26, 2, 30)
    assert evaluate(periods.audit_timestamp(time_in_paris_dst_gap), "x int", 0) == [
        time_in_paris_dst_gap
    ]


def test_ranking_lines_round_half_even_and_do_not_truncate():
    schema = (
        "code_postal string, prix_m2_median decimal(10,2), prix_m2_moyen decimal(10,2),"
        " nb_transactions bigint, surface_moyenne decimal(10,2)"
    )
    cases = {
        (
            "75001",
            10000.5,
            10001.5,
            4,
            42.25,
        ): "75001      |           10000 |           10002 |       4 |     42.2 m²",
        (
            "75001 CEDEX",
            1,
            2,
            10**7,
            42.35,
        ): "75001 CEDEX |               1 |               2 | 10000000 |     42.4 m²",
        ("75001", None, 2, 3, 4): None,
    }
    assert_evaluates_to(formatting.format_ranking_line(), schema, cases)


def test_format_alert_message():
    cases = {
        (7, 2.5): "Variation forte détectée: Arrondissement 7 -> 2.50%",
        (12, -1234.56): "Variation forte détectée: Arrondissement 12 -> -1234.56%",
        (None, 3): None,
    }
    assert_evaluates_to(
        formatting.format_alert_message(),
        "arrondissement int, variation_pct decimal(6,2)",
        cases,
    )


def test_valid_positions():
    valid = dict.fromkeys([(2.35, 48.85), (0, 1), (-180, -90)], True)
    invalid = dict.fromkeys([(0, 0), (180.1, 0), (1, 90.1), (math.nan, 1)], False)
    assert_evaluates_to(
        geo.is_valid_position(), "longitude double, latitude double", valid | invalid
    )


def test_grid_cell_floors_positive_and_negative_coordinates():
    assert_evaluates_to(
        geo.grid_cell("x"), "x double", {0.0049: 0, 0.005: 1, -0.0001: -1}
    )


def test_distance_across_antimeridian():
    distances = evaluate(
        geo.distance_m("a", F.lit(0), "b", F.lit(0)),
        "a double, b double",
        (179.5, -179.5),
        (0, 180),
    )
    assert distances == pytest.approx(
        [geo.EARTH_RADIUS_M * math.radians(1), geo.EARTH_RADIUS_M * math.pi]
    )


def test_town_names_normalize_case_whitespace_and_unicode_but_keep_accents():
    assert_evaluates_to(
        text.normalize_town_name(),
        "nom_commune string",
        {" ÉVRY ": "évry", "E\u0301vry": "évry", "Evry": "evry", None: None},
    )


def test_normalize_street_name():
    cases = {
        "Av. de l'Œillet-Doré": "AVENUE DE L OEILLET DORE",
        "  r  ste Anne ": "RUE SAINTE ANNE",
        "RUE DU 8 MAI": "RUE DU 8 MAI",
        "Alle\u0301e R": "ALLEE R",
        "BD": "BOULEVARD",
        "": "",
        None: None,
    }
    assert_evaluates_to(text.normalize_street_name(), "adresse_nom_voie string", cases)
