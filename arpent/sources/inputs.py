"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from arpent.schemas import TableSpec


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # A file stream treats a plain path as a directory; the braces make it a glob, which also matches a single file.
    path_glob = f"{data_dir}/{{{spec.name}}}.parquet"
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )
