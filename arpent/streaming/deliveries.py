"""Streaming jobs over CSV lines, each parsed using its file's header from a static table of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arpent.functions.columns import exprs
from arpent.operators.cleaning import clean_sales
from arpent.operators.csv_lines import parse_archived_lines
from arpent.operators.quality import row_counts, validity_rate
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import EDITION_PRICES, FILE_COUNTS, STREAMED_ROWS
from arpent.sources.warehouse import Warehouse
from arpent.streaming import build_checkpointed_writer


def ingest_lines(
    lines: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Write parsed lines to ``streamed_rows``, partitioned by batch and delivery, and record row counts per file.

    Both writes overwrite their batch's partition, so replaying a batch creates no duplicates.
    """
    rows_table = warehouse.table(STREAMED_ROWS)
    counts_table = warehouse.table(FILE_COUNTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_table.replace(batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        counts_table.replace(
            row_counts(rows_table.read(batch_id), ["batch_id", "file_id"], rules),
            batch_id,
        )

    return build_checkpointed_writer(
        parse_archived_lines(lines, files), warehouse, STREAMED_ROWS
    ).foreachBatch(write_batch)


def compute_file_quality(warehouse: Warehouse) -> DataFrame:
    """Return each file's total and valid row counts so far, and its validity rate as a percentage."""
    batch_counts_df = warehouse.table(FILE_COUNTS).read()
    totals_df = batch_counts_df.groupBy("file_id").agg(
        *exprs("sum(nb_total) AS nb_total", "sum(nb_valides) AS nb_valides")
    )
    return totals_df.withColumn("taux_validite", validity_rate())


def track_latest_editions(
    lines: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain ``edition_prices`` with district prices from each year's latest delivery that has a valid row.

    The streaming state has one row per delivery and district. Late lines from an older delivery update only its state.
    """
    delivery_prices_df = (
        clean_sales(parse_archived_lines(lines, files), rules)
        .groupBy("snapshot_year", "fetched_at", "code_postal")
        .agg(*exprs("count(*) AS nb_transactions", "avg(prix_m2) AS prix_m2_moyen"))
    )

    def write_latest_prices(batch_df: DataFrame, _batch_id: int) -> None:
        with_latest_df = batch_df.selectExpr(
            "*", "max(fetched_at) OVER (PARTITION BY snapshot_year) AS latest"
        )
        warehouse.table(EDITION_PRICES).replace(
            with_latest_df.filter("fetched_at = latest")
        )

    return build_checkpointed_writer(
        delivery_prices_df, warehouse, EDITION_PRICES, "complete"
    ).foreachBatch(write_latest_prices)
