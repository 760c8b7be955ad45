"""Data quality metrics for raw rows, and the quality gate that blocks bad batches from loading into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import finite_or_null, nan_to_null
from arpent.functions.postal import department, normalize_postal_code
from arpent.operators.cleaning import build_cleaning_checks, passes_cleaning_checks
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import SALE_COLUMNS

QUALITY_COUNTS = (
    "nb_total",
    "nb_valides",
    "nb_prix_aberrant",
    "nb_surface_aberrante",
    "nb_doublons",
)


class QualityGateError(ValueError):
    """Raised when a batch's share of valid rows is too low for it to be loaded."""


def is_price_outlier(rules: Rules = DEFAULT_RULES) -> Column:
    return nan_to_null("valeur_fonciere") <= rules.price_floor


def is_area_outlier(rules: Rules = DEFAULT_RULES) -> Column:
    return ~nan_to_null("surface_reelle_bati").between(rules.min_area, rules.max_area)


def validity_rate() -> Column:
    """Return ``nb_valides`` as a percentage of ``nb_total``, or 0 if there are no rows."""
    return F.expr("coalesce(try_divide(100D * nb_valides, nb_total), 0)")


def _normalize_for_comparison(raw: DataFrame) -> DataFrame:
    """Convert NaN measures to null and normalize postal codes so that equivalent rows compare equal."""
    measures = {
        name: nan_to_null(name) for name in ("valeur_fonciere", "surface_reelle_bati")
    }
    return raw.withColumns({**measures, "code_postal": normalize_postal_code()})


def _copies(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate on the ``by`` and business columns, and add each row's number of occurrences as ``count``."""
    return _normalize_for_comparison(raw).groupBy(*by, *SALE_COLUMNS).count()


def _aggregate_quality_counts(
    occurrences: DataFrame, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count total rows, rows matching each condition, and duplicates beyond the first occurrence."""
    metrics = {
        "nb_total": F.col("count"),
        **{
            name: F.when(condition, F.col("count"))
            for name, condition in conditions.items()
        },
        "nb_doublons": F.expr("count - 1"),
    }
    return occurrences.groupBy(*by).agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def row_counts(
    raw: DataFrame, by: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count all rows (``nb_total``) and rows that pass the cleaning checks (``nb_valides``)."""
    return raw.groupBy(*by).agg(
        F.count("*").alias("nb_total"),
        F.count_if(passes_cleaning_checks(rules)).alias("nb_valides"),
    )


def quality_counts(
    raw: DataFrame, by: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``QUALITY_COUNTS`` in one pass: total rows, valid rows, price outliers, area outliers and duplicates."""
    return _aggregate_quality_counts(
        _copies(raw, by),
        by,
        nb_valides=passes_cleaning_checks(rules),
        nb_prix_aberrant=is_price_outlier(rules),
        nb_surface_aberrante=is_area_outlier(rules),
    )


def with_gate_result(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the validity rate (``taux_validite``) and the quality gate result (``passed``).

    The threshold is low because well-formed sales outside the city also count as invalid.
    """
    rate = validity_rate()
    return counts.withColumns(
        {"taux_validite": rate, "passed": rate >= rules.min_valid_pct}
    )


def quality_report(
    raw: DataFrame, by: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return with_gate_result(quality_counts(raw, by, rules), rules)


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Return the report if every row passed the gate, and raise ``QualityGateError`` otherwise."""
    failed = report.filter("NOT passed").first()
    if failed:
        raise QualityGateError(
            f"Only {failed.nb_valides} of {failed.nb_total} rows are usable; nothing was loaded."
        )
    return report


def quality_by_department(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count missing prices, outliers, dates outside the snapshot year and duplicates per year and department."""
    return _aggregate_quality_counts(
        _copies(raw, ["snapshot_year"]).withColumn("dept", department()),
        ["snapshot_year", "dept"],
        nb_sans_prix=F.isnull("valeur_fonciere"),
        nb_prix_aberrant=is_price_outlier(rules),
        nb_surface_aberrante=is_area_outlier(rules),
        nb_hors_annee=F.expr("year(date_mutation) != snapshot_year"),
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return the duplicate groups counted in ``nb_doublons``, with the number of distinct sales in each.

    Separate flats with identical attributes also appear as duplicates.
    """
    return (
        _normalize_for_comparison(raw)
        .groupBy("snapshot_year", *SALE_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS nb_lignes",
                "count(DISTINCT id_mutation) AS nb_mutations",
                "min(id_mutation) AS first_mutation",
            )
        )
        .filter("nb_lignes > 1")
    )


def rejection_funnel(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows first rejected by each cleaning check and the rows remaining after it, per year."""
    checks = build_cleaning_checks(rules)
    first_failure = F.coalesce(
        *(
            F.when(check, None).otherwise(step)
            for step, check in enumerate(checks.values(), start=1)
        ),
        F.lit(len(checks) + 1),
    )
    steps_sql = ", ".join(
        f"struct({step} AS step, '{check_name}' AS rule,"
        f" count_if(failed_at = {step}) AS nb_rejected, count_if(failed_at > {step}) AS nb_remaining)"
        for step, check_name in enumerate(checks, start=1)
    )
    yearly_counts = (
        raw.withColumn("failed_at", first_failure)
        .groupBy("snapshot_year")
        .agg(F.expr(f"array({steps_sql}) AS steps"))
    )
    return yearly_counts.selectExpr("snapshot_year", "inline(steps)")


def profile_columns(
    raw: DataFrame, by: Sequence[str], columns: Sequence[str] = tuple(SALE_COLUMNS)
) -> DataFrame:
    """Compute the missing value count, exact distinct count and maximum string length per group and column."""
    dtypes = dict(raw.dtypes)

    def stack_args_sql(column: str) -> str:
        """Build a column's (name, text, number) arguments for ``stack``, avoiding slow number-to-string casts."""
        if dtypes[column] == "string":
            return f"'{column}', {column}, double(NULL)"
        numeric_sql = f"unix_date({column})" if dtypes[column] == "date" else column
        return f"'{column}', string(NULL), nanvl(double({numeric_sql}), NULL)"

    unpivoted = raw.selectExpr(
        *by,
        f"stack({len(columns)}, {', '.join(map(stack_args_sql, columns))}) AS (column_name, text, number)",
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr("*", "text IS NULL AND number IS NULL AS missing")
    )
    return value_counts.groupBy(*by, "column_name").agg(
        *exprs(
            "sum(count) AS nb_lignes",
            "sum(IF(missing, count, 0)) AS nb_missing",
            "count_if(NOT missing) AS nb_distinct",
            "max(length(text)) AS max_length",
        )
    )


def run_log_anomalies(
    runs: DataFrame, rules: Rules = DEFAULT_RULES, lookback_days: int = 7
) -> DataFrame:
    """Report missed runs, retries, gate failures and sudden validity drops for each day spanned by the run log.

    A day's validity rate comes from its last run. The baseline is the median daily rate over the previous
    ``lookback_days`` days.
    """
    dated_runs = runs.filter("date_run IS NOT NULL").withColumn(
        "rate", finite_or_null("taux_validite")
    )
    daily_stats = dated_runs.groupBy(F.expr("date(date_run) AS jour")).agg(
        *exprs(
            "count(*) AS nb_runs",
            f"count_if(rate < {rules.min_valid_pct}D) AS nb_failed",
            "max_by(rate, struct(date_run, id)) AS taux_validite",
        )
    )
    prior_rates = daily_stats.selectExpr(
        f"explode(sequence(jour + 1, jour + {lookback_days})) AS jour", "taux_validite"
    )
    baseline = prior_rates.groupBy("jour").agg(
        F.expr("median(taux_validite) AS taux_habituel")
    )
    date_spine = daily_stats.selectExpr(
        "sequence(min(jour), max(jour)) AS span"
    ).selectExpr("explode(span) AS jour")
    filled = (
        date_spine.join(daily_stats, "jour", "left")
        .join(baseline, "jour", "left")
        .fillna(0, ["nb_runs", "nb_failed"])
    )
    return filled.selectExpr(
        "jour",
        "nb_runs",
        "nb_runs = 0 AS missed",
        "nb_runs > 1 AS retried",
        "nb_failed",
        "taux_validite",
        "taux_habituel",
        "(taux_validite < taux_habituel / 2) IS TRUE AS sudden_drop",
    )
