"""Repair and standardize postal codes and town names that cause sales to be misgrouped or dropped.

Rows are pre-aggregated by spelling variant, so later steps run on a much smaller dataset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.postal import (
    district_from_postal,
    is_in_city,
    is_valid_postal_code,
    normalize_postal_code,
    postal_code_to_int,
)
from arpent.functions.text import normalize_town_name
from arpent.operators.skew import join_lookup
from arpent.rules import PARIS, City


def count_postal_code_variants(raw_df: DataFrame, city: City = PARIS) -> DataFrame:
    """Count rows per raw postal code (``code_brut``), adding its normalized form, integer value and district."""
    variants = raw_df.groupBy(F.expr("code_postal AS code_brut")).agg(
        F.expr("count(*) AS nb_lignes")
    )
    return variants.withColumn(
        "code_postal", normalize_postal_code("code_brut")
    ).select(
        "code_brut",
        "code_postal",
        postal_code_to_int().alias("cp_int"),
        F.when(is_in_city(city=city), district_from_postal(city=city)).alias(
            "arrondissement"
        ),
        "nb_lignes",
    )


def propose_postal_codes(raw_df: DataFrame) -> DataFrame:
    """Propose the town's most frequent valid postal code for each invalid or missing one.

    The town code is the prefix of the parcel ID.
    """
    variants = (
        raw_df.filter("id_parcelle IS NOT NULL")
        .groupBy(
            *exprs(
                "substring(id_parcelle, 1, 5) AS code_commune",
                "code_postal AS code_brut",
            )
        )
        .agg(F.expr("count(*) AS nb_lignes"))
        .withColumn("code_postal", normalize_postal_code("code_brut"))
        .withColumn("is_sound", is_valid_postal_code())
    )
    valid_counts = (
        variants.filter("is_sound")
        .groupBy("code_commune", "code_postal")
        .agg(F.expr("sum(nb_lignes) AS votes"))
    )
    proposals = valid_counts.groupBy("code_commune").agg(
        *exprs(
            "min_by(code_postal, struct(-votes, code_postal)) AS code_propose",
            "max(votes) AS votes",
        )
    )
    return join_lookup(
        variants.filter("is_sound IS NOT TRUE"), proposals, ["code_commune"]
    ).selectExpr(
        "code_commune",
        "code_brut",
        "nb_lignes",
        "code_propose",
        "coalesce(votes, 0) AS nb_support",
    )


def standardize_town_names(sales: DataFrame) -> DataFrame:
    """Map each town name to the most frequent variant with the same postal code and ``normalize_town_name`` value."""
    variants = (
        sales.select("code_postal", "nom_commune")
        .dropna()
        .groupBy("code_postal", "nom_commune")
    )
    town_window = Window.partitionBy("code_postal", "town")
    return (
        variants.agg(F.expr("count(*) AS nb_lignes"))
        .withColumn("town", normalize_town_name())
        .withColumns(
            {
                "nom_canonique": F.expr(
                    "min_by(nom_commune, struct(-nb_lignes, nom_commune))"
                ).over(town_window),
                "nb_variantes": F.count("*").over(town_window),
            }
        )
        .drop("town")
    )
