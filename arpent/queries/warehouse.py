"""Queries that load, upsert and refresh warehouse tables, in Parquet and in a relational database."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.functions.periods import audit_timestamp
from arpent.operators import constraints, history
from arpent.operators.cleaning import clean_sales
from arpent.operators.prices import compute_district_monthly_stats, reconcile_prices
from arpent.operators.rankings import top_districts, with_report_lines
from arpent.operators.trends import variation_alerts, with_alert_messages
from arpent.plans import loads, migration, summary
from arpent.plans.compaction import compact_table
from arpent.plans.publish import publish_prices
from arpent.plans.reports import write_ranking
from arpent.plans.runs import Run
from arpent.queries import REPORT_YEAR
from arpent.queries.workspace import new_warehouse
from arpent.sources.database import embedded_database
from arpent.sources.inputs import read_input

log = logging.getLogger(__name__)


def load_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned sales for all years into the sales table, then overwrite the partitions of reissued years."""
    warehouse = new_warehouse(spark)
    for input_spec in (schemas.MUTATIONS, schemas.MUTATIONS_REISSUED):
        raw_df = read_input(spark, data_dir, input_spec)
        loads.load_sales(warehouse, raw_df, history.get_snapshot_years(raw_df), Run())
    return warehouse.table(schemas.SALES).read().drop("created_at")


def load_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly district statistics for all years; ``action`` marks rows as inserted, updated or untouched."""
    warehouse, run = new_warehouse(spark), Run()
    stored_prices_df = read_input(spark, data_dir, schemas.STORED_PRICES)
    migration.import_district_prices(warehouse, stored_prices_df)
    sales_df = clean_sales(read_input(spark, data_dir, schemas.MUTATIONS))
    loads.load_prices(warehouse, compute_district_monthly_stats(sales_df), run)

    stored_keys_df = stored_prices_df.selectExpr(
        *schemas.PRICE_KEY, "true AS was_stored"
    ).distinct()
    written_this_run = F.col("updated_at") == audit_timestamp(run.started_at)
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(written_this_run, "updated")
        .otherwise("untouched")
    )
    prices_df = warehouse.table(schemas.DISTRICT_PRICES).read()
    labelled_df = prices_df.join(
        stored_keys_df, list(schemas.PRICE_KEY), "left"
    ).select(*prices_df.columns, action.alias("action"))
    return labelled_df.drop("updated_at")


def upsert_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a large batch of updates, rejecting those that violate constraints, and return the price table."""
    warehouse = new_warehouse(spark)
    migration.import_district_prices(
        warehouse, read_input(spark, data_dir, schemas.STORED_PRICES)
    )
    loads.apply_price_updates(
        warehouse, read_input(spark, data_dir, schemas.PRICE_UPDATES), Run()
    )
    return warehouse.table(schemas.DISTRICT_PRICES).read()


def check_price_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a plain insert of the updates into the price table and count the violations of each constraint."""
    updates_df = read_input(spark, data_dir, schemas.PRICE_UPDATES).withColumnRenamed(
        "sent_at", "updated_at"
    )
    try:
        new_warehouse(spark).table(schemas.DISTRICT_PRICES).insert(updates_df)
    except constraints.ConstraintError as exc:
        log.warning("%s", exc)
    return constraints.count_constraint_violations(updates_df, schemas.DISTRICT_PRICES)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid updates to the price table's schema, rounding values and replacing NaN with null."""
    updates_df = read_input(spark, data_dir, schemas.PRICE_UPDATES).withColumnRenamed(
        "sent_at", "updated_at"
    )
    valid_df, _ = constraints.split_valid_invalid(updates_df, schemas.DISTRICT_PRICES)
    return constraints.conform_to_schema(valid_df, schemas.DISTRICT_PRICES)


def district_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of the report year's top 20 stored prices and return those rows with their report lines."""
    ranking_df = top_districts(
        read_input(spark, data_dir, schemas.STORED_PRICES), REPORT_YEAR
    )
    write_ranking(new_warehouse(spark), ranking_df, REPORT_YEAR)
    return with_report_lines(ranking_df).selectExpr(
        "rang",
        "code_postal",
        "mois",
        "prix_m2_median",
        "prix_m2_moyen",
        "bigint(nb_transactions) AS nb_transactions",
        "surface_moyenne",
        "ligne",
    )


def append_trends_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report year's price changes to the trend history and build an alert for each large change in it."""
    warehouse, run = new_warehouse(spark), Run()
    migration.import_trend_history(
        warehouse, read_input(spark, data_dir, schemas.STORED_TRENDS)
    )
    loads.append_trend_history(
        warehouse, read_input(spark, data_dir, schemas.STORED_PRICES), REPORT_YEAR, run
    )
    alerts_df = variation_alerts(warehouse.table(schemas.TREND_HISTORY).read())
    flagged_df = alerts_df.withColumn("appended", F.col("run_id") == run.id).drop(
        "id", "created_at", "run_id"
    )
    return with_alert_messages(flagged_df)


def compact_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trend history, storing the latest row per district and month with its copy and version counts."""
    table = new_warehouse(spark).table(schemas.COMPACTED_TRENDS)
    table.replace(
        history.deduplicate_trends(read_input(spark, data_dir, schemas.STORED_TRENDS))
    )
    return table.read()


def compact_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored sales to a table in three batches, compact the resulting small files and return the table."""
    table = new_warehouse(spark).table(schemas.SALES_BY_YEAR)
    sales_df = read_input(spark, data_dir, schemas.STORED_SALES).withColumn(
        "annee", F.year("date_mutation")
    )
    for batch_index in range(3):
        table.append(
            sales_df.filter(f"coalesce(month(created_at), 0) % 3 = {batch_index}")
        )
    compact_table(table)
    return table.read()


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the monthly summary from sales loaded before the report year, then refresh it from all stored sales."""
    warehouse = new_warehouse(spark)
    sales_df = read_input(spark, data_dir, schemas.STORED_SALES)
    summary.create_summary(
        warehouse,
        sales_df.filter(
            F.col("created_at") < audit_timestamp(datetime(REPORT_YEAR, 1, 1))
        ),
    )
    summary.refresh_summary(warehouse, sales_df)
    return warehouse.table(schemas.MONTHLY_SUMMARY).read()


def refresh_summary_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the summary with sales loaded after the report year and return the affected groups."""
    warehouse = new_warehouse(spark)
    sales_df = read_input(spark, data_dir, schemas.STORED_SALES)
    last_refresh = datetime(REPORT_YEAR + 1, 1, 1)
    is_summarized = F.isnull("created_at") | (
        F.col("created_at") < audit_timestamp(last_refresh)
    )
    summary.create_summary(warehouse, sales_df.filter(is_summarized))
    return summary.refresh_touched_groups(warehouse, sales_df, last_refresh)


def reconcile_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored district statistics with stored sales, marking rows as missing, orphaned, equal or different."""
    sales_df = clean_sales(read_input(spark, data_dir, schemas.STORED_SALES))
    return reconcile_prices(
        sales_df,
        migration.current_prices(read_input(spark, data_dir, schemas.STORED_PRICES)),
    )


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each monthly median price with its validity interval (SCD Type 2)."""
    return history.build_revision_history(
        read_input(spark, data_dir, schemas.PRICE_UPDATES)
    )


def price_known_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored sale to the latest median price sent for its postal code as of the sale's load time."""
    sales_df = read_input(spark, data_dir, schemas.STORED_SALES)
    return history.join_price_as_of_load(
        sales_df, read_input(spark, data_dir, schemas.PRICE_UPDATES)
    )


def publish_prices_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly prices for all years to an embedded database, upsert the reissued data and return the table."""
    database = embedded_database(spark)
    for input_spec in (schemas.MUTATIONS, schemas.MUTATIONS_REISSUED):
        publish_prices(database, read_input(spark, data_dir, input_spec))
    return database.read(schemas.POSTAL_PRICES, split_by="mois")


def read_alerts_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend history to an embedded database and read back its large changes using predicate pushdown."""
    database = embedded_database(spark)
    database.create_table(schemas.STORED_TRENDS)
    database.append(
        read_input(spark, data_dir, schemas.STORED_TRENDS), schemas.STORED_TRENDS
    )
    return variation_alerts(database.read(schemas.STORED_TRENDS, split_by="id")).drop(
        "prix_courant", "prix_precedent"
    )
