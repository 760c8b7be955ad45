"""Sales seasonality and warehouse load delay metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.periods import year_and_month
from arpent.functions.postal import department
from arpent.operators.cleaning import with_postal_code_and_dept
from arpent.operators.quantiles import aggregate_with_quantiles
from arpent.rules import DEFAULT_RULES, Rules

DELAY_HORIZONS = (30, 90, 365)


def compute_seasonal_profile(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct sales per department and calendar month, zero-filled. ``indice`` is 100 for an average month."""
    sales = with_postal_code_and_dept(
        raw_df.filter(F.col("nature_mutation") == rules.sale_nature)
    ).dropna(subset=["dept", "date_mutation"])
    monthly_counts = sales.groupBy(*exprs("dept", "month(date_mutation) AS mois")).agg(
        F.expr("count(DISTINCT id_mutation) AS sales")
    )
    dept_profiles = monthly_counts.groupBy("dept").agg(
        *exprs(
            "map_from_entries(collect_list(struct(mois, sales))) AS by_month",
            "sum(sales) / 12 AS monthly_mean",
        )
    )
    return dept_profiles.selectExpr("*", "explode(sequence(1, 12)) AS mois").selectExpr(
        "dept",
        "mois",
        "coalesce(by_month[mois], 0) AS nb_ventes",
        "100 * nb_ventes / monthly_mean AS indice",
    )


def with_load_delay(stored_sales: DataFrame) -> DataFrame:
    """Add ``delay``, the number of calendar days from the sale date to the load date."""
    return stored_sales.selectExpr(
        "*", "datediff(date(created_at), date_mutation) AS delay"
    )


def summarize_load_delays(stored_sales: DataFrame) -> DataFrame:
    """Compute the median load delay and the row count within each horizon, per department and month of sale.

    A negative delay indicates an incorrect date. Such rows are counted separately and excluded from the median.
    """
    delays = (
        with_load_delay(stored_sales)
        .filter("delay IS NOT NULL")
        .withColumns(
            {
                "dept": department(),
                **year_and_month(),
                "wait": F.expr("IF(delay >= 0, delay, NULL)"),
            }
        )
    )
    return aggregate_with_quantiles(
        delays,
        ["dept", "annee", "mois"],
        "wait",
        {"median_delay": 0.5},
        "count(*) AS nb_lignes",
        "count_if(delay < 0) AS nb_negative",
        *(f"count_if(wait <= {days}) AS nb_within_{days}" for days in DELAY_HORIZONS),
    )
