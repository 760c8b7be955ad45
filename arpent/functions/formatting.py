"""French-language formatting for reports and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal code, median and mean price per m², number of sales, mean area.
RANKING_LINE = "%-10s | %15.0f | %15.0f | %7d | %8.1f m²"
# District, percent change.
ALERT_MESSAGE = "Variation forte détectée: Arrondissement %d -> %.2f%%"


def _format_unless_null(template: str, *values: Column) -> Column:
    all_non_null = F.concat(*(value.cast("string") for value in values)).isNotNull()
    return F.when(all_non_null, F.format_string(template, *values))


def format_ranking_line() -> Column:
    """Format a district price row as a fixed-width line with half-even rounding; null if any value is null."""
    return _format_unless_null(
        RANKING_LINE,
        F.col("code_postal"),
        F.bround("prix_m2_median", 0).cast("double"),
        F.bround("prix_m2_moyen", 0).cast("double"),
        F.col("nb_transactions"),
        F.bround("surface_moyenne", 1).cast("double"),
    )


def format_alert_message() -> Column:
    """Format the alert message for a trend row; null if the district or percent change is null."""
    return _format_unless_null(
        ALERT_MESSAGE, F.col("arrondissement"), F.col("variation_pct").cast("double")
    )
