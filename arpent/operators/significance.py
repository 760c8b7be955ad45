"""Statistical significance tests for month-over-month price changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.ordered import OrderedGroups


def monthly_rank_tests(sales_df: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test between consecutive months for each postal code.

    Expects the output of ``filter_dated_sales``. ``part_hausse`` is the fraction of cross-month sale pairs in which
    the later sale has the higher price, with ties counting as half. A running count over the sorted prices
    computes it without a cross join.
    """
    month_keys = ["code_postal", "month"]
    counts_df = (
        sales_df.selectExpr(
            "code_postal",
            "prix_m2",
            "annee * 12 + mois - 1 AS sold",
            "explode(array(0, 1)) AS ahead",
        )
        .groupBy("code_postal", F.expr("sold + ahead AS month"), "prix_m2")
        .agg(
            *exprs(
                "count_if(ahead = 0) AS later",
                "count_if(ahead = 1) AS earlier",
                "double(count(*)) AS tied",
            )
        )
    )
    ranked_df = (
        OrderedGroups.of(counts_df, month_keys, ["prix_m2"])
        .with_running_total("earlier_so_far", "earlier")
        .to_frame()
    )
    totals_df = ranked_df.groupBy(*month_keys).agg(
        *exprs(
            "sum(later) AS nb_courant",
            "sum(earlier) AS nb_precedent",
            "double(sum(later)) * sum(earlier) AS pairs",
            "sum(later * (earlier_so_far - earlier / 2)) AS rises",
            "sum(tied) AS n",
            "IF(count(*) > 1, sum(tied * tied * tied - tied), NULL) AS ties",
        )
    )
    return totals_df.filter("pairs > 0").selectExpr(
        "code_postal",
        "int(floor(month / 12)) AS annee",
        "pmod(month, 12) + 1 AS mois",
        "nb_courant",
        "nb_precedent",
        "rises / pairs AS part_hausse",
        "(rises - pairs / 2) / sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))) AS z",
        f"(abs(z) > {critical_z}D) IS TRUE AS significatif",
    )
