"""Anomaly scores that measure how far each sale deviates from sales of the same property type and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import finite_or_null
from arpent.models.levels import (
    fit_location_levels,
    build_log_histogram,
    with_location_level,
)
from arpent.operators.cleaning import with_postal_code_and_dept
from arpent.operators.skew import join_lookup, materialize_lookup
from arpent.scratch import materialize

# Log-scale signals to score. Prices are floored at one euro, and sales without a built area use the total price.
_SIGNALS = {
    "prix": "ln(IF(price < 1, 1, price) / coalesce(area, 1))",
    "surface": "ln(area / premises)",
    "pieces": "ln(living_area / rooms)",
}
_PEER_GROUP_KEYS = ("signal", "kind")
# Shrinkage prevents a single erroneous sale from setting the baseline for its own location.
_SHRINKAGE_WEIGHTS = {"department_weight": 5, "country_weight": 1}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor the spread so that small deviations are not flagged in low-variance peer groups.
_MIN_SPREAD = 0.1
_MAX_NOMINAL_PRICE = 1000


def score_sales(raw_df: DataFrame, threshold: float = 4) -> DataFrame:
    """Return one row per sale with robust z-scores for price, area per property and area per room.

    Each z-score is the deviation from the local median for the property type, divided by that type's national
    spread. Medians and quartiles keep outliers from distorting the baseline. ``score`` is the largest absolute
    z-score, ``prix_attendu`` is the expected price, and ``reason`` is the likely error for a sale that scores at
    least ``threshold`` or has inconsistent rows.
    """
    signals_sql = ", ".join(
        f"'{name}', {expression}" for name, expression in _SIGNALS.items()
    )
    sales_df = materialize(_aggregate_per_sale(raw_df))
    signals_df = sales_df.selectExpr(
        "*", f"stack({len(_SIGNALS)}, {signals_sql}) AS (signal, value)"
    ).filter("value IS NOT NULL")

    levels_df = fit_location_levels(
        signals_df, "value", _PEER_GROUP_KEYS, **_SHRINKAGE_WEIGHTS
    )
    residuals_df = with_location_level(
        signals_df, levels_df, "level", by=_PEER_GROUP_KEYS
    ).selectExpr("*", "value - level AS excess")
    iqr = F.expr("percentile(step, 0.75, count) - percentile(step, 0.25, count) AS iqr")
    spreads_df = materialize_lookup(
        build_log_histogram(residuals_df, _PEER_GROUP_KEYS, "excess")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(iqr)
    )
    z_score_sql = f"excess / greatest(iqr / {_NORMAL_IQR}, {_MIN_SPREAD})"
    scores_df = (
        join_lookup(residuals_df, spreads_df, _PEER_GROUP_KEYS)
        .groupBy("id_mutation")
        .agg(
            *exprs(
                "max(exp(level)) FILTER (WHERE signal = 'prix') AS unit_price",
                *(
                    f"max({z_score_sql}) FILTER (WHERE signal = '{name}') AS z_{name}"
                    for name in _SIGNALS
                ),
                f"max(abs({z_score_sql})) AS worst",
            )
        )
    )
    scored_sales_df = sales_df.join(scores_df, "id_mutation", "left").selectExpr(
        "*", "unit_price * coalesce(area, 1) AS prix_attendu"
    )
    return scored_sales_df.selectExpr(
        "id_mutation",
        "kind",
        "price AS valeur_fonciere",
        "prix_attendu",
        *(f"z_{name}" for name in _SIGNALS),
        f"greatest(worst, IF(contradictory, {threshold}D, 0D)) AS score",
        f"{_anomaly_reason_sql(threshold)} AS reason",
    )


def _aggregate_per_sale(raw_df: DataFrame) -> DataFrame:
    """Aggregate to one row per sale with its price, location, built area, room count and main property type (``kind``)."""
    deduplicated_df = raw_df.distinct().withColumns(
        {
            "price": finite_or_null("valeur_fonciere"),
            "area": finite_or_null("surface_reelle_bati"),
            "type": F.expr("lower(trim(type_local))"),
        }
    )
    sales_df = deduplicated_df.groupBy("id_mutation").agg(
        *exprs(
            "CASE WHEN bool_or(type = 'local commercial') THEN 'commercial' WHEN bool_or(type = 'maison') THEN 'house'"
            " WHEN bool_or(type = 'appartement') THEN 'flat' WHEN bool_or(area > 0) THEN 'other' END AS built_kind",
            "max(price) AS price",
            "max(code_postal) AS code_postal",
            "sum(area) FILTER (WHERE area > 0) AS area",
            "nullif(count_if(area > 0), 0) AS premises",
            "sum(area) FILTER (WHERE area > 0 AND nombre_pieces_principales > 0) AS living_area",
            "sum(nombre_pieces_principales) FILTER (WHERE area > 0 AND nombre_pieces_principales > 0) AS rooms",
            "(min(price) < max(price) OR min(area) < 0) IS TRUE AS contradictory",
        )
    )
    return with_postal_code_and_dept(sales_df).selectExpr(
        "* EXCEPT (built_kind)", "IF(area IS NULL, 'unbuilt', built_kind) AS kind"
    )


def _anomaly_reason_sql(threshold: float) -> str:
    # An extra or missing digit changes a price by a factor of about ten.
    log10_error_sql = "abs(log10(price / prix_attendu))"
    return f"""
        CASE
            WHEN z_prix <= -{threshold} AND price <= {_MAX_NOMINAL_PRICE} THEN 'token_price'
            WHEN abs(z_surface) >= {threshold} THEN 'implausible_area'
            WHEN abs(z_pieces) >= {threshold} THEN 'area_and_rooms_disagree'
            WHEN abs(z_prix) >= {threshold} AND {log10_error_sql} BETWEEN 0.8 AND 1.2 THEN 'slipped_digit'
            WHEN abs(z_prix) >= {threshold} THEN IF(z_prix < 0, 'price_too_low', 'price_too_high')
            WHEN contradictory THEN 'contradictory_rows'
        END
    """
