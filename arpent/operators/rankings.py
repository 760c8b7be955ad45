"""Rankings of districts and postal codes by median price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.formatting import format_ranking_line
from arpent.functions.numbers import round_half_up
from arpent.operators.ordered import OrderedGroups
from arpent.operators.prices import (
    compute_district_price_stats,
    compute_rounded_medians,
    select_year,
    with_period,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.scratch import materialize


def top_districts(
    stats: DataFrame, year: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the year's district statistics rows with the highest median price, ranked in ``rang``.

    Null medians rank first so that they get noticed. Ties are broken by lowest postal code, then earliest month.
    """
    order_by = [F.desc_nulls_first("prix_m2_median"), "code_postal", "mois"]
    top_rows = select_year(stats, year).orderBy(*order_by).limit(rules.ranking_size)
    return top_rows.select(
        F.row_number()
        .over(Window.partitionBy("annee").orderBy(*order_by))
        .alias("rang"),
        "*",
    )


def whole_year_ranking(
    sales: DataFrame, year: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``top_districts`` directly from a year's cleaned sales, rounding measures to match the warehouse."""
    stats = with_period(compute_district_price_stats(sales), year)
    measures = [name for name, sql_type in stats.dtypes if sql_type == "double"]
    rounded = stats.withColumns(
        {name: round_half_up(name).cast("decimal(38,2)") for name in measures}
    )
    return top_districts(rounded, year, rules)


def with_report_lines(stats: DataFrame) -> DataFrame:
    return stats.withColumn("ligne", format_ranking_line())


def top_codes_per_department(
    sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the postal codes with the highest median price per department and year, breaking ties by lowest code."""
    medians = compute_rounded_medians(
        sales.filter("dept IS NOT NULL"),
        ["snapshot_year", "dept", "code_postal"],
        "double",
    )
    ranked = medians.selectExpr(
        "snapshot_year",
        "dept",
        "row_number() OVER (PARTITION BY snapshot_year, dept ORDER BY prix_m2_median DESC, code_postal) AS rang",
        "code_postal",
        "nb_transactions",
        "prix_m2_median",
    )
    return ranked.filter(f"rang <= {rules.ranking_size}")


def rank_moves(sales: DataFrame) -> DataFrame:
    """Compute each postal code's yearly national rank and its year-over-year ``gain``. Ties share a rank."""
    medians = compute_rounded_medians(sales, ["code_postal", "annee"]).selectExpr(
        "*", "-prix_m2_median AS cheapness"
    )
    ranked = (
        OrderedGroups.of(materialize(medians), ["annee"], ["cheapness"])
        .with_rank("rank")
        .to_frame()
    )
    previous_year_window = "PARTITION BY code_postal ORDER BY annee RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return ranked.selectExpr(
        "code_postal",
        "annee",
        "prix_m2_median",
        "int(rank) AS rang",
        f"int(max(rank) OVER ({previous_year_window})) AS rang_precedent",
    ).selectExpr("*", "rang_precedent - rang AS gain")
