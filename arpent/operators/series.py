"""Monthly and quarterly time series built from the output of ``filter_dated_sales``.

Sales are aggregated to one row per location and period before any window function runs, so window partition
size is bounded by the number of periods, regardless of sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.periods import month_number, split_month_number
from arpent.operators.prices import compute_rounded_medians
from arpent.operators.quantiles import aggregate_with_median
from arpent.operators.trends import is_alert, period_variation, previous_period_price
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import PRICE_KEY


def _with_gaps(monthly_df: DataFrame) -> DataFrame:
    """Add the ``month`` number and ``gap_months``, the number of months since the postal code's previous row."""
    return monthly_df.withColumn("month", month_number()).selectExpr(
        "*",
        "month - lag(month) OVER (PARTITION BY code_postal ORDER BY annee, mois) AS gap_months",
    )


def monthly_changes(sales_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each postal code's change in median price since its previous month with sales, and flag alerts."""
    changes_df = period_variation(
        _with_gaps(compute_rounded_medians(sales_df, PRICE_KEY)), series=["code_postal"]
    )
    change_pct = F.col("variation_pct").cast("decimal(22,2)")
    return changes_df.select(
        *PRICE_KEY,
        "prix_courant",
        "prix_precedent",
        "gap_months",
        change_pct,
        is_alert(rules).alias("alerte"),
    )


def sustained_moves(sales_df: DataFrame, min_moves: int = 3) -> DataFrame:
    """Find runs of consecutive monthly rises or falls per postal code. A missing or unchanged month ends a run."""
    paired_df = previous_period_price(
        _with_gaps(compute_rounded_medians(sales_df, PRICE_KEY)), series=["code_postal"]
    )
    moves_df = paired_df.filter(
        "gap_months = 1 AND prix_courant != prix_precedent"
    ).selectExpr(
        "*",
        "IF(prix_courant > prix_precedent, 'up', 'down') AS direction",
        "make_date(annee, mois, 1) AS first_day",
    )
    # Gaps and islands: the month minus the row number for its direction is constant within a run.
    runs_df = moves_df.selectExpr(
        "*",
        "month - row_number() OVER (PARTITION BY code_postal, direction ORDER BY month) AS run",
    )
    return (
        runs_df.groupBy("code_postal", "direction", "run")
        .agg(
            *exprs(
                "min(first_day) AS first_month",
                "max(first_day) AS last_month",
                "int(count(*)) AS nb_moves",
                "min_by(prix_precedent, month) AS prix_debut",
                "max_by(prix_courant, month) AS prix_fin",
            )
        )
        .filter(f"nb_moves >= {min_moves}")
        .select(
            "code_postal",
            "first_month",
            "last_month",
            "direction",
            "nb_moves",
            "prix_debut",
            "prix_fin",
        )
    )


def year_over_year(sales_df: DataFrame) -> DataFrame:
    """Index each department's monthly median price and volume against the same month a year earlier (base 100)."""
    monthly_df = aggregate_with_median(
        sales_df.filter("dept IS NOT NULL"), ["dept", "annee", "mois"]
    )
    prior_year_window = "PARTITION BY dept, mois ORDER BY annee RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return monthly_df.selectExpr(
        "*",
        f"100D * prix_m2_median / max(prix_m2_median) OVER ({prior_year_window}) AS indice_prix",
        f"100D * nb_transactions / max(nb_transactions) OVER ({prior_year_window}) AS indice_volume",
    )


def gap_filled_series(sales_df: DataFrame) -> DataFrame:
    """Return every month from a postal code's first sale to its last, forward-filling the median over gaps."""
    monthly_df = aggregate_with_median(
        sales_df.withColumn("month", month_number()), ["code_postal", "month"]
    )
    spans_df = monthly_df.selectExpr(
        "*",
        "lead(month) OVER (PARTITION BY code_postal ORDER BY month) - month AS span",
    )
    filled_df = spans_df.selectExpr(
        "*", "explode(sequence(0, coalesce(span, 1) - 1)) AS age_months"
    )
    return filled_df.withColumns(
        split_month_number(F.expr("month + age_months"))
    ).selectExpr(
        *PRICE_KEY,
        "IF(age_months = 0, nb_transactions, 0) AS nb_transactions",
        "prix_m2_median",
        "age_months",
    )


def mix_adjusted_index(sales_df: DataFrame, base_year: int) -> DataFrame:
    """Compute a quarterly price index per department, stratified by postal code and dwelling type.

    Each stratum's median is divided by its ``base_year`` median and weighted by its turnover in that year,
    so a shift in sales toward more expensive locations or dwelling types does not affect the index.
    """
    dwellings_df = sales_df.filter(
        "dept IS NOT NULL AND type_local IN ('Appartement', 'Maison')"
    )
    # Base-year sales are also assigned to quarter 0, a sentinel for the full year.
    quarters_expr = f"IF(annee = {base_year}, array(quarter(date_mutation), 0), array(quarter(date_mutation)))"
    strata_df = aggregate_with_median(
        dwellings_df.selectExpr("*", f"explode({quarters_expr}) AS trimestre"),
        ["dept", "code_postal", "type_local", "annee", "trimestre"],
        "sum(double(valeur_fonciere)) AS turnover",
    )
    baseline = F.expr(
        "max(IF(trimestre = 0, struct(prix_m2_median AS price, turnover AS weight), NULL))"
    )
    return (
        strata_df.withColumn(
            "base", baseline.over(Window.partitionBy("code_postal", "type_local"))
        )
        .filter("trimestre > 0 AND base IS NOT NULL")
        .groupBy("dept", "annee", "trimestre")
        .agg(
            *exprs(
                "count(*) AS nb_strates",
                "100 * sum(base.weight * prix_m2_median / base.price) / sum(base.weight) AS indice",
            )
        )
    )
