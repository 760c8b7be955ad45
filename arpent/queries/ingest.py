"""Queries that ingest CSV files into the raw data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import finite_or_null
from arpent.operators import csv_lines
from arpent.operators.history import diff_snapshots
from arpent.operators.linkage import link_snapshots
from arpent.operators.parcels import parcel_register
from arpent.plans.deliveries import land_deliveries
from arpent.queries import REPORT_YEAR
from arpent.queries.workspace import new_warehouse, restore_source
from arpent.rules import PARIS
from arpent.schemas import (
    CSV_FILES,
    CSV_LINES,
    MUTATIONS,
    MUTATIONS_REISSUED,
    PARCEL_REGISTER,
    QUARANTINE,
    SALE_COLUMNS,
)
from arpent.scratch import new_scratch_path
from arpent.sources.csv_files import list_deliveries, read_csv_files
from arpent.sources.inputs import read_input
from arpent.sources.lake import Lake


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the business columns of well-formed lines from all plain and gzipped files, regardless of header layout."""
    return read_csv_files(spark, restore_source(spark, data_dir), SALE_COLUMNS).select(
        "file_name", *SALE_COLUMNS
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns from all files, including addresses, parcels, coordinates and delivery metadata."""
    return read_csv_files(spark, restore_source(spark, data_dir))


def csv_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched lines, parsed rows and skipped lines per file."""
    fetched_df = (
        audit_file_headers(spark, data_dir)
        .groupBy("file_name")
        .agg(F.expr("sum(nb_lines) AS nb_lines"))
    )
    parsed_df = read_snapshot_files(spark, data_dir).groupBy("file_name").count()
    return fetched_df.join(parsed_df, "file_name", "left").selectExpr(
        "file_name",
        "nb_lines",
        "coalesce(count, 0) AS nb_rows",
        "nb_lines - nb_rows AS nb_skipped",
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the reader skips or pads, partitioned by reason, so data loss can be audited."""
    table = new_warehouse(spark).table(QUARANTINE)
    lines_df = read_input(spark, data_dir, CSV_LINES)
    files_df = read_input(spark, data_dir, CSV_FILES)
    table.replace(csv_lines.malformed_lines(lines_df, files_df))
    return table.read()


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalized header, line count and any missing columns required for cleaning."""
    return csv_lines.audit_headers(
        read_input(spark, data_dir, CSV_LINES), read_input(spark, data_dir, CSV_FILES)
    )


def land_snapshots_in_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries in order, each overwriting its year, and return statistics per lake partition."""
    agg_exprs = exprs(
        "count(*) AS nb_lignes",
        "count(valeur_fonciere) AS nb_prix",
        "min(date_mutation) AS date_min",
        "max(date_mutation) AS date_max",
    )
    return _land_and_read_rows(spark, data_dir).groupBy("annee", "dept").agg(*agg_exprs)


def build_parcel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each year's latest files, then store each parcel's address, coordinates, land area and latest sale."""
    table = new_warehouse(spark).table(PARCEL_REGISTER)
    table.replace(
        parcel_register(_land_and_read_rows(spark, data_dir, latest_only=True))
    )
    return table.read()


def overwrite_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the department partitions present in a reissue, and report which edition each partition holds."""
    lake = Lake(
        spark,
        new_scratch_path(spark, "lake"),
        {**MUTATIONS.columns, "edition": "string"},
    )
    lake.append(
        read_input(spark, data_dir, MUTATIONS).withColumn("edition", F.lit("first"))
    )
    lake.replace_departments(
        read_input(spark, data_dir, MUTATIONS_REISSUED).withColumn(
            "edition", F.lit("reissued")
        )
    )
    agg_exprs = exprs(
        "count(*) AS nb_lignes",
        "count(DISTINCT id_mutation) AS nb_mutations",
        F.max(finite_or_null("valeur_fonciere")).alias("prix_max"),
    )
    return lake.read().groupBy("annee", "dept", "edition").agg(*agg_exprs)


def read_lake_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all years, then read the raw Paris rows for the report year without scanning other partitions."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), MUTATIONS.columns)
    lake.append(read_input(spark, data_dir, MUTATIONS))
    return lake.read(REPORT_YEAR, PARIS.department).select(
        "annee", "dept", "id_mutation", *SALE_COLUMNS
    )


def diff_snapshot_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added, removed or changed in the reissued file."""
    return diff_snapshots(
        read_input(spark, data_dir, MUTATIONS),
        read_input(spark, data_dir, MUTATIONS_REISSUED),
    )


def link_sales_across_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each reissued sale to the earlier sale it duplicates or corrects, matching on content rather than ID."""
    return link_snapshots(
        read_input(spark, data_dir, MUTATIONS),
        read_input(spark, data_dir, MUTATIONS_REISSUED),
    )


def _land_and_read_rows(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> DataFrame:
    source_dir = restore_source(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    if list_deliveries(spark, source_dir):
        land_deliveries(spark, source_dir, lake, latest_only)
    return lake.read(missing_ok=True)
