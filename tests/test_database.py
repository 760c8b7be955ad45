"""Tests for the JDBC source and sink, using an embedded in-process database."""

import pytest
from arpent.operators.constraints import ConstraintError
from arpent.plans import loads
from arpent.queries.warehouse import read_alerts_from_database
from arpent.schemas import (
    DISTRICT_PRICES,
    MARKET_TRENDS,
    POSTAL_PRICES,
    PRICE_UPDATES,
    STORED_PRICES,
    TableSpec,
)
from tests.support import get_final_plan, make_df, to_sorted_tuples


def prices(*rows: tuple[str, float | None], num_transactions: int = 1):
    common_fields = {"annee": 2023, "mois": 1, "nb_transactions": num_transactions}
    return make_df(
        PRICE_UPDATES,
        [
            {**common_fields, "code_postal": postal_code, "prix_m2_median": median}
            for postal_code, median in rows
        ],
    )


def test_alert_filter_is_pushed_down_to_database(spark, configure, awkward_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(read_alerts_from_database(spark, awkward_dir))
    assert "*Or(GreaterThan(variation_pct,2.00),LessThan(variation_pct,-2.00))" in plan
