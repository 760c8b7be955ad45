"""Jobs that process a directory of deliveries, using the layout described in ``arpent.sources.csv_files``.

Each job accepts ``multiline``; set it if quoted CSV fields may contain line breaks.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import attrgetter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from arpent.operators.cleaning import clean_sales
from arpent.operators.quality import QUALITY_COUNTS, quality_counts, with_gate_result
from arpent.operators.quantiles import aggregate_with_median
from arpent.operators.skew import join_lookup
from arpent.plans.loads import log_quality
from arpent.plans.runs import Run
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import SALE_COLUMNS, YEARLY_PRICES
from arpent.scratch import materialized
from arpent.sources.csv_files import (
    Delivery,
    list_deliveries,
    list_files,
    read_csv_files,
)
from arpent.sources.lake import Lake
from arpent.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_KEY = ("snapshot_year", "fetched_at")


def land_deliveries(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    latest_only: bool = False,
    concurrent_years: int = 4,
    multiline: bool = False,
) -> None:
    """Ingest all deliveries into the lake in fetch order, or only each year's latest if ``latest_only`` is set.

    Each delivery overwrites its year without a quality check. Years are separate partitions, so they are ingested
    concurrently. Raises ``FileNotFoundError`` if there are no deliveries.
    """

    @inheritable_thread_target(spark)
    def ingest_year(deliveries: Sequence[Delivery]) -> None:
        for delivery in deliveries[-1:] if latest_only else deliveries:
            raw_df = read_csv_files(
                spark, delivery.path, lake.columns, multiline=multiline
            )
            lake.replace_year(raw_df, delivery.snapshot_year)
            log.info(
                "Landed %d as fetched at %s",
                delivery.snapshot_year,
                delivery.fetched_at,
            )

    year_groups = [
        list(group)
        for _, group in groupby(
            _require_deliveries(spark, source_dir), attrgetter("snapshot_year")
        )
    ]
    with ThreadPoolExecutor(concurrent_years) as pool:
        for future in [
            pool.submit(ingest_year, deliveries) for deliveries in year_groups
        ]:
            future.result()


def gate_deliveries(
    warehouse: Warehouse,
    source_dir: str,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = False,
) -> DataFrame:
    """Log and return one quality gate result per delivery; ``passed`` marks those that may be loaded."""
    raw_df = read_csv_files(
        warehouse.spark, source_dir, SALE_COLUMNS, multiline=multiline
    )
    return _log_gate_results(warehouse, source_dir, raw_df, run, rules)


def backfill(
    warehouse: Warehouse,
    source_dir: str,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = False,
) -> None:
    """Rebuild ``yearly_prices`` from all deliveries, logging each and skipping those that fail the quality gate.

    Each district gets its statistics from the latest passing delivery that contains it. A single upsert versioned
    by ``fetched_at`` is equivalent to upserting deliveries sequentially, and parses the files only once.
    Raises ``FileNotFoundError`` if there are no deliveries. Files outside a delivery directory are logged with
    null keys and are not loaded.
    """
    _require_deliveries(warehouse.spark, source_dir)
    parsed_df = read_csv_files(
        warehouse.spark, source_dir, SALE_COLUMNS, multiline=multiline
    )
    with materialized(parsed_df.drop("file_name")) as raw_df:
        passed_df = (
            _log_gate_results(warehouse, source_dir, raw_df, run, rules)
            .filter("passed")
            .select(*DELIVERY_KEY)
        )
        stats_df = aggregate_with_median(
            clean_sales(raw_df, rules), [*DELIVERY_KEY, "code_postal"]
        )
        accepted_df = stats_df.join(
            passed_df, list(DELIVERY_KEY), "left_semi"
        ).withColumnRenamed("snapshot_year", "annee")
        warehouse.table(YEARLY_PRICES).upsert(accepted_df, version=["fetched_at"])


def _require_deliveries(spark: SparkSession, source_dir: str) -> list[Delivery]:
    if deliveries := list_deliveries(spark, source_dir):
        return deliveries
    raise FileNotFoundError(
        f"{source_dir} has no delivery: its files must lie under snapshot_year=…/fetched_at=…."
    )


def _log_gate_results(
    warehouse: Warehouse, source_dir: str, raw_df: DataFrame, run: Run, rules: Rules
) -> DataFrame:
    # A delivery with only empty files has no rows, but must still be logged as a failure.
    deliveries_df = (
        list_files(warehouse.spark, source_dir).select(*DELIVERY_KEY).distinct()
    )
    counts_df = join_lookup(
        deliveries_df, quality_counts(raw_df, DELIVERY_KEY, rules), DELIVERY_KEY
    )
    results_df = log_quality(
        warehouse,
        with_gate_result(counts_df.fillna(0, list(QUALITY_COUNTS)), rules),
        run,
    )
    if rejected_count := results_df.filter("NOT passed").count():
        log.warning(
            "Run %s: %d deliveries kept too few rows and are refused",
            run.id,
            rejected_count,
        )
    return results_df
