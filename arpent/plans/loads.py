"""Load sales, price statistics, trends and quality metrics into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators.cleaning import clean_sales
from arpent.operators.constraints import split_valid_invalid
from arpent.operators.history import UPDATE_ORDER
from arpent.operators.merge import get_latest_per_key
from arpent.operators.trends import period_variation
from arpent.plans.runs import Run
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# An existing price row keeps its district number when an upsert overwrites its metrics.
PRESERVED_ON_UPDATE = ("arrondissement",)


def log_quality(warehouse: Warehouse, report_df: DataFrame, run: Run) -> DataFrame:
    """Append a run's quality report to the quality log and return the stored rows.

    Each run writes its own partition per year, so a retry overwrites its rows instead of duplicating them.
    """
    table = warehouse.table(schemas.QUALITY_RUNS)
    table.replace_partitions(run.stamp(report_df, "date_run"))
    return table.read(run.id)


def load_sales(
    warehouse: Warehouse,
    raw_df: DataFrame,
    years: Sequence[int],
    run: Run,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite the given snapshot years of the sales table with the cleaned rows from ``raw_df``.

    Cleaned rows that do not fit the table's column types are written to ``rejected_sales`` without truncation.
    """
    valid_df, rejected_df = split_valid_invalid(
        run.stamp(clean_sales(raw_df, rules), "created_at"), schemas.SALES
    )
    year_column = F.col("snapshot_year")
    for spec, df in ((schemas.REJECTED_SALES, rejected_df), (schemas.SALES, valid_df)):
        table = warehouse.table(spec)
        if not table.is_new():
            # Overwrite each year's partition explicitly, so it is cleared even when there are no new rows.
            for year in years:
                table.replace(df.filter(year_column == year), year)
        else:
            table.replace_partitions(df.filter(year_column.isin(list(years))))


def load_prices(warehouse: Warehouse, stats_df: DataFrame, run: Run) -> int:
    """Upsert district statistics and return the row count. Any constraint violation rejects the whole batch."""
    table = warehouse.table(schemas.DISTRICT_PRICES)
    row_count = table.upsert(
        run.stamp(stats_df, "updated_at"), preserve=PRESERVED_ON_UPDATE
    )
    log.info("Run %s: %d price rows written", run.id, row_count)
    return row_count


def validate_updates(
    warehouse: Warehouse, updates_df: DataFrame, run: Run
) -> DataFrame:
    """Write updates that violate the price table's constraints to ``rejected_updates`` and return the valid ones."""
    valid_df, rejected_df = split_valid_invalid(updates_df, schemas.DISTRICT_PRICES)
    warehouse.table(schemas.REJECTED_UPDATES).replace(
        rejected_df.withColumn("run_id", F.lit(run.id)), run.id
    )
    return valid_df


def apply_price_updates(warehouse: Warehouse, updates_df: DataFrame, run: Run) -> int:
    """Upsert a batch of price statistics updates and return the number accepted.

    The batch is deduplicated to the latest record per key, which is equivalent to applying the updates
    sequentially in the order sent. A resent record is counted once.
    """
    valid_df = validate_updates(warehouse, updates_df, run)
    latest_df = get_latest_per_key(
        valid_df, schemas.PRICE_KEY, UPDATE_ORDER, PRESERVED_ON_UPDATE
    )
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.upsert(
        latest_df.withColumnRenamed("sent_at", "updated_at"),
        preserve=PRESERVED_ON_UPDATE,
    )
    accepted_count = valid_df.select("update_id").distinct().count()
    log.info("Run %s: %d updates accepted", run.id, accepted_count)
    return accepted_count


def replace_trends(warehouse: Warehouse, year: int, run: Run) -> None:
    """Recompute one year of ``market_trends`` from the stored, rounded medians."""
    trends_df = period_variation(warehouse.table(schemas.DISTRICT_PRICES).read(year))
    warehouse.table(schemas.MARKET_TRENDS).replace(
        run.stamp(trends_df, "created_at"), year
    )


def append_trend_history(
    warehouse: Warehouse, prices_df: DataFrame, year: int, run: Run
) -> None:
    """Append the year's price changes to ``trend_history``. Any numeric overflow rejects the whole batch."""
    trends_df = run.stamp(period_variation(prices_df, year), "created_at").withColumn(
        "id", F.lit(None)
    )
    warehouse.table(schemas.TREND_HISTORY).insert(trends_df)
