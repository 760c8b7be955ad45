"""End-to-end pipeline runs: daily and monthly loads, restarts, corrections and backfills."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent import schemas
from arpent.operators.cleaning import clean_sales, union_batches
from arpent.operators.history import compare_prices
from arpent.operators.prices import compute_district_monthly_stats
from arpent.operators.quality import QualityGateError
from arpent.operators.rankings import top_districts
from arpent.operators.trends import is_alert
from arpent.plans import deliveries, migration
from arpent.plans.loads import load_prices
from arpent.plans.market_run import Periods, Step, run_market
from arpent.plans.runs import Run
from arpent.queries import REPORT_YEAR
from arpent.queries.workspace import new_warehouse, restore_source
from arpent.rules import PARIS
from arpent.scratch import materialize, new_scratch_path
from arpent.sources.inputs import read_input
from arpent.sources.lake import Lake
from arpent.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DISTRICT_MONTH = ("code_postal", "arrondissement", "annee", "mois")


def _run_or_warn(
    source: str | DataFrame, lake: str, warehouse: Warehouse, **options: object
) -> None:
    """Process the report year. On a quality gate failure, log a warning and leave downstream tables unchanged."""
    try:
        run_market(
            warehouse.spark, source, lake, warehouse.root, REPORT_YEAR, **options
        )
    except QualityGateError as error:
        log.warning("%s", error)


def daily_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the report year's latest files and rank districts by the stored prices."""
    warehouse = new_warehouse(spark)
    _run_or_warn(
        restore_source(spark, data_dir, REPORT_YEAR),
        new_scratch_path(spark, "lake"),
        warehouse,
    )
    ranking = top_districts(
        warehouse.table(schemas.DISTRICT_PRICES).read(), REPORT_YEAR
    )
    quality_runs = (
        warehouse.table(schemas.QUALITY_RUNS)
        .read()
        .withColumnRenamed("snapshot_year", "annee")
    )
    return ranking.join(quality_runs, "annee").select(
        "rang", *_DISTRICT_MONTH, *schemas.PRICE_MEASURES, "nb_total", "nb_valides"
    )


def monthly_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report year month by month into the existing price table and return price changes and alerts."""
    warehouse = new_warehouse(spark)
    migration.import_district_prices(
        warehouse, read_input(spark, data_dir, schemas.STORED_PRICES)
    )
    source = restore_source(spark, data_dir, REPORT_YEAR)
    _run_or_warn(
        source, new_scratch_path(spark, "lake"), warehouse, periods=Periods.MONTHS
    )
    trends = (
        warehouse.table(schemas.MARKET_TRENDS)
        .read(REPORT_YEAR)
        .withColumn("alerte", is_alert())
    )
    return trends.select(
        *_DISTRICT_MONTH, "prix_courant", "prix_precedent", "variation_pct", "alerte"
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the quality step, resume it with the same run ID, and return control totals per table."""
    warehouse = new_warehouse(spark)
    lake_path = new_scratch_path(spark, "lake")
    raw_sales = read_input(spark, data_dir, schemas.MUTATIONS).filter(
        f"snapshot_year = {REPORT_YEAR}"
    )
    run_pipeline = partial(
        _run_or_warn,
        raw_sales,
        lake_path,
        warehouse,
        periods=Periods.ALL_MONTHS,
        run=Run(),
    )
    run_pipeline(stop_after=Step.QUALITY)
    run_pipeline()

    control_specs = {
        "lake": (
            Lake(spark, lake_path, schemas.MUTATIONS.columns).read(REPORT_YEAR),
            "count(DISTINCT id_mutation)",
        ),
        "quality": (warehouse.table(schemas.QUALITY_RUNS).read(), "sum(nb_valides)"),
        "prices": (
            warehouse.table(schemas.DISTRICT_PRICES).read(),
            "sum(nb_transactions)",
        ),
        "trends": (
            warehouse.table(schemas.MARKET_TRENDS).read(),
            "count(prix_precedent)",
        ),
    }
    return union_batches(
        df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS nb_lignes",
            f"coalesce({total_expr}, 0) AS total",
        )
        for table_name, (df, total_expr) in control_specs.items()
    )


def rerun_on_corrected_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report year's original and corrected snapshots in turn and compare the stored monthly statistics."""
    warehouse = new_warehouse(spark)
    lake = Lake(spark, new_scratch_path(spark, "lake"), schemas.MUTATIONS.columns)

    def load_snapshot(spec: schemas.TableSpec) -> DataFrame:
        lake.replace_year(
            read_input(spark, data_dir, spec).filter(f"snapshot_year = {REPORT_YEAR}"),
            REPORT_YEAR,
        )
        load_prices(
            warehouse,
            compute_district_monthly_stats(
                clean_sales(lake.read(REPORT_YEAR, PARIS.department))
            ),
            Run(),
        )
        return warehouse.table(schemas.DISTRICT_PRICES).read()

    original_prices = materialize(load_snapshot(schemas.MUTATIONS))
    return compare_prices(original_prices, load_snapshot(schemas.MUTATIONS_REISSUED))


def quality_gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per delivery, append them to the existing run log, and return the gate results."""
    warehouse = new_warehouse(spark)
    migration.import_quality_runs(
        warehouse, read_input(spark, data_dir, schemas.STORED_RUNS)
    )
    return deliveries.gate_deliveries(
        warehouse, restore_source(spark, data_dir), Run()
    ).drop("run_id", "date_run")


def backfill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yearly district prices from all deliveries that pass the quality gate."""
    warehouse = new_warehouse(spark)
    deliveries.backfill(warehouse, restore_source(spark, data_dir), Run())
    return warehouse.table(schemas.YEARLY_PRICES).read()
