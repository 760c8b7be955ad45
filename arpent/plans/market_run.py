"""The market pipeline: ingest a year's raw files into the lake, apply the quality gate, build prices and reports."""

from dataclasses import dataclass
from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators import prices
from arpent.operators.cleaning import clean_sales
from arpent.operators.quality import enforce_quality_gate, quality_report
from arpent.operators.rankings import top_districts, whole_year_ranking
from arpent.plans import loads, reports
from arpent.plans.runs import Run, run_once
from arpent.plans.summary import refresh_summary
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.csv_files import listing_digest, read_csv_files
from arpent.sources.lake import Lake
from arpent.sources.warehouse import Warehouse


class Periods(StrEnum):
    """The grain of the price table. A warehouse holds only one, since yearly and January rows share the same key."""

    YEAR = "year"
    """One row per district for the whole file, regardless of sale date, stored as month 1."""
    MONTHS = "months"
    """One row per district and month of the file's year."""
    ALL_MONTHS = "all-months"
    """One row per district and month with a sale in the file, including late-arriving records for other years."""


class Step(StrEnum):
    """The steps of a market run, in execution order."""

    LAKE = "lake"
    QUALITY = "quality"
    GATE = "gate"
    SALES = "sales"
    PRICES = "prices"
    RANKING = "ranking"
    TRENDS = "trends"
    SUMMARY = "summary"


def run_market(
    spark: SparkSession,
    source: str | DataFrame,
    lake: str,
    warehouse: str,
    year: int,
    *,
    periods: Periods = Periods.YEAR,
    rules: Rules = DEFAULT_RULES,
    run: Run | None = None,
    stop_after: Step | None = None,
    multiline: bool = False,
) -> "MarketRun":
    """Load one edition of a year's data and refresh all downstream tables and reports.

    Rerunning the same edition is idempotent, except for the quality log and the audit timestamps.

    Args:
        spark: The Spark session.
        source: The directory of the edition's plain or gzipped CSV files, or an already typed DataFrame.
        lake: The root directory of the lake.
        warehouse: The root directory of the warehouse.
        year: The year that the edition covers.
        periods: Whether prices are aggregated by year or by month.
        rules: The market definition and its thresholds.
        run: The run ID and start time. Pass an interrupted run to execute only its unfinished steps.
            If the source files or any option have changed since, all steps are rerun.
        stop_after: The last step to execute, for example to inspect the quality report before loading.
        multiline: Whether quoted CSV fields may contain line breaks.

    Raises:
        FileNotFoundError: The source does not exist.
        QualityGateError: Too few rows are valid. The lake and the quality log are written, but nothing downstream.
        OtherMarketError: The warehouse holds a different city, sale type or grain. Nothing is loaded.
        ConstraintError: A statistic violates the price table's constraints.
    """
    if isinstance(source, str):
        raw_df = read_csv_files(spark, source, multiline=multiline).select(
            *schemas.DELIVERED_COLUMNS
        )
        edition = listing_digest(spark, source)
    else:
        input_files = [unquote(uri) for uri in source.inputFiles()]
        raw_df = source
        edition = f"{listing_digest(spark, input_files)} {source.semanticHash()}"
    raw_lake = Lake(spark, lake, dict(raw_df.dtypes))
    job = MarketRun(
        raw_lake, Warehouse(spark, warehouse), year, periods, rules, run or Run()
    )
    job.execute(
        raw_df, f"{edition=} {multiline=} {lake=} periods={periods} {rules}", stop_after
    )
    return job


@dataclass(frozen=True)
class MarketRun:
    """A run of the market pipeline, with methods to read its outputs."""

    lake: Lake
    warehouse: Warehouse
    year: int
    periods: Periods
    rules: Rules
    run: Run

    def execute(
        self, raw_df: DataFrame, fingerprint: str, stop_after: Step | None = None
    ) -> None:
        actions = {
            Step.LAKE: lambda: self.lake.replace_year(raw_df, self.year),
            Step.QUALITY: self._log_quality,
            Step.GATE: lambda: enforce_quality_gate(self.quality()),
            Step.SALES: self._store_sales,
            Step.PRICES: self._store_prices,
            Step.RANKING: self._write_ranking,
            Step.TRENDS: self._write_trends,
            Step.SUMMARY: self._refresh_summary,
        }
        for step, action in actions.items():
            run_once(
                self.warehouse, self.run, f"{self.year}-{step}", fingerprint, action
            )
            if step == stop_after:
                break

    def quality(self) -> DataFrame:
        """Return this run's row from the quality log."""
        return self.warehouse.table(schemas.QUALITY_RUNS).read(self.run.id, self.year)

    def ranking(self) -> DataFrame:
        """Return the districts ranked by descending price over the whole year."""
        if self.periods == Periods.YEAR:
            return top_districts(
                self.warehouse.table(schemas.DISTRICT_PRICES).read(self.year),
                self.year,
                self.rules,
            )
        return whole_year_ranking(
            clean_sales(self._city_rows(), self.rules), self.year, self.rules
        )

    def trends(self) -> DataFrame:
        return self.warehouse.table(schemas.MARKET_TRENDS).read(self.year)

    def global_stats(self) -> DataFrame:
        """Return the city's median and mean price, with the total and valid row counts."""
        return prices.compute_global_price_stats(
            self.lake.read(self.year), ["annee"], self.rules
        )

    def _city_rows(self) -> DataFrame:
        """Read only the lake partition for the city's department, since cleaning filters out all other rows."""
        return self.lake.read(self.year, self.rules.city.department).withColumn(
            "snapshot_year", F.col("annee")
        )

    def _stats(self) -> DataFrame:
        sales_df = clean_sales(self._city_rows(), self.rules)
        if self.periods == Periods.YEAR:
            return prices.with_period(
                prices.compute_district_price_stats(sales_df), self.year
            )
        if self.periods == Periods.MONTHS:
            sales_df = sales_df.filter(F.year("date_mutation") == self.year)
        return prices.compute_district_monthly_stats(sales_df)

    def _log_quality(self) -> None:
        report_df = quality_report(self.lake.read(self.year), rules=self.rules)
        labelled_df = report_df.selectExpr(
            "*", f"{self.year} AS snapshot_year", "NULL AS fetched_at"
        )
        loads.log_quality(self.warehouse, labelled_df, self.run)

    def _store_sales(self) -> None:
        category = f"{self.rules.sale_nature} of {self.rules.property_type}"
        postal_codes = self.rules.city.postal_codes
        period = "year" if self.periods == Periods.YEAR else "month"
        self.warehouse.claim(
            f"{category} in {postal_codes[0]} to {postal_codes[-1]} by {period}"
        )
        loads.load_sales(
            self.warehouse, self._city_rows(), [self.year], self.run, self.rules
        )

    def _store_prices(self) -> None:
        loads.load_prices(self.warehouse, self._stats(), self.run)

    def _write_ranking(self) -> None:
        reports.write_ranking(self.warehouse, self.ranking(), self.year)

    def _write_trends(self) -> None:
        loads.replace_trends(self.warehouse, self.year, self.run)
        reports.write_alerts(self.warehouse, self.trends(), self.year, self.rules)

    def _refresh_summary(self) -> None:
        refresh_summary(self.warehouse, self.warehouse.table(schemas.SALES).read())
