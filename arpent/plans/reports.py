"""Human-readable text reports produced by a run."""

from pyspark.sql import DataFrame

from arpent.operators.rankings import with_report_lines
from arpent.operators.trends import variation_alerts, with_alert_messages
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.warehouse import Warehouse


def write_ranking(warehouse: Warehouse, ranking_df: DataFrame, year: int) -> None:
    """Write the small ``top_districts`` result to the ``ranking_<year>`` report as a single file sorted by rank.

    A row with a null metric gets a placeholder with its postal code instead of a blank line.
    """
    line_expr = (
        "coalesce(ligne, format_string('%-10s | mesures incomplètes', code_postal))"
    )
    sorted_df = with_report_lines(ranking_df).coalesce(1).sortWithinPartitions("rang")
    warehouse.write_report(f"ranking_{year}", sorted_df.selectExpr(line_expr))


def write_alerts(
    warehouse: Warehouse, trends_df: DataFrame, year: int, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the ``alerts_<year>`` report: one message per large price change, in chronological order."""
    alerts_df = with_alert_messages(variation_alerts(trends_df, rules)).orderBy(
        "annee", "mois", "arrondissement"
    )
    warehouse.write_report(
        f"alerts_{year}",
        alerts_df.selectExpr("format_string('%d-%02d %s', annee, mois, message)"),
    )
