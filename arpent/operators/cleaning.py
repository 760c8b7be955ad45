"""Filter raw rows to plausible sales. Nulls and NaNs fail every check, and duplicates are preserved."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import price_per_m2
from arpent.functions.periods import year_and_month
from arpent.functions.postal import (
    department,
    district_from_postal,
    is_in_city,
    normalize_postal_code,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import SALE_COLUMNS


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with ``_`` before trimming: `` Code Postal`` becomes ``_code_postal``."""
    return rows.toDF(*(name.lower().replace(" ", "_").strip() for name in rows.columns))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def _has_type(rules: Rules) -> Column:
    return F.col("type_local") == rules.property_type


def _has_nature(rules: Rules) -> Column:
    return F.col("nature_mutation") == rules.sale_nature


def _is_in_department(rules: Rules) -> Column:
    prefix = rules.city.department
    has_prefix = F.startswith(normalize_postal_code(), F.lit(prefix))
    # Also filter on the raw column to enable Parquet predicate pushdown, unless zero-padding could create the prefix.
    return (
        has_prefix
        if prefix.startswith("0")
        else F.startswith("code_postal", F.lit(prefix)) & has_prefix
    )


def _is_in_district(rules: Rules) -> Column:
    return is_in_city(normalize_postal_code(), rules.city)


def _has_plausible_area(rules: Rules) -> Column:
    return F.col("surface_reelle_bati").between(rules.min_area, rules.max_area)


def _has_plausible_price(rules: Rules) -> Column:
    price = F.col("valeur_fonciere")
    # Spark sorts NaN above infinity, so the upper bound rejects both.
    return (price > rules.price_floor) & (price < math.inf)


def build_cleaning_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the checks that a raw row must pass, keyed by name, in the order that rejections are reported."""
    return {
        "type": _has_type(rules),
        "prefix": _is_in_department(rules),
        "nature": _has_nature(rules),
        "district": _is_in_district(rules),
        "area": _has_plausible_area(rules),
        "price": _has_plausible_price(rules),
    }


def passes_cleaning_checks(rules: Rules = DEFAULT_RULES) -> Column:
    return reduce(and_, build_cleaning_checks(rules).values())


def filter_category(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with the configured property type and sale nature. Matching is case- and whitespace-sensitive."""
    return rows.filter(_has_type(rules) & _has_nature(rules))


def filter_postal_prefix(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows in the city's department. Postal codes are zero-padded first, so ``7500`` does not match ``75``."""
    return rows.filter(_is_in_department(rules))


def filter_postal_range(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with a district postal code. The city's other codes, such as ``75116``, are dropped."""
    return rows.filter(_is_in_district(rules))


def filter_surface_range(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rows.filter(_has_plausible_area(rules))


def filter_min_price(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rows.filter(_has_plausible_price(rules))


def filter_positive_measures(rows: DataFrame) -> DataFrame:
    """Keep rows with a positive price and area, so that the price per square metre is defined."""
    return rows.filter(
        " AND ".join(
            f"{name} > 0 AND NOT isnan({name})"
            for name in ("valeur_fonciere", "surface_reelle_bati")
        )
    )


def clean_sales(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows that pass every check, normalize their postal code, and add ``arrondissement`` and ``prix_m2``.

    Missing business columns are treated as null, so a file without postal codes yields no rows.
    """
    rows = normalize_column_names(rows)
    missing = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in SALE_COLUMNS.items()
        if name not in rows.columns
    }
    code = normalize_postal_code()
    return (
        rows.withColumns(missing)
        .filter(passes_cleaning_checks(rules))
        .withColumns(
            {
                "code_postal": code,
                "arrondissement": district_from_postal(code, rules.city),
                "prix_m2": price_per_m2(),
            }
        )
    )


def filter_plausible_sales(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply all checks except the location checks and add ``prix_m2``. By default, keeps flats in any location."""
    return (
        rows.transform(filter_category, rules)
        .transform(filter_surface_range, rules)
        .transform(filter_min_price, rules)
        .withColumn("prix_m2", price_per_m2())
    )


def with_postal_code_and_dept(rows: DataFrame) -> DataFrame:
    """Normalize the ``code_postal`` of raw rows and add their ``dept``."""
    return rows.withColumn("code_postal", normalize_postal_code()).withColumn(
        "dept", department()
    )


def filter_priced_sales(stored_sales: DataFrame) -> DataFrame:
    """Keep sales of any type with a positive price and area, adding ``prix_m2``, ``dept``, ``annee`` and ``mois``."""
    derived_columns = {
        "prix_m2": price_per_m2(),
        "dept": department(),
        **year_and_month(),
    }
    return filter_positive_measures(stored_sales).withColumns(derived_columns)


def filter_dated_sales(stored_sales: DataFrame) -> DataFrame:
    """Apply ``filter_priced_sales`` to rows that have the postal code and date required for a time series."""
    return filter_priced_sales(
        stored_sales.filter("code_postal IS NOT NULL AND date_mutation IS NOT NULL")
    )
