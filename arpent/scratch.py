"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arpent.sources.filesystem import ManagedFolder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arpent-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory; ``prefix`` makes it easier to identify."""
    return f"{_shared_root(spark)}/arpent/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet directory and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also
    gives the optimizer accurate size statistics and allows column pruning downstream. The directory
    is removed when the application exits.
    """
    materialized_df, folder = _write_to_new_folder(rows)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but remove the temporary directory when the ``with`` block exits."""
    materialized_df, folder = _write_to_new_folder(rows)
    try:
        yield materialized_df
    finally:
        folder.remove()


def _write_to_new_folder(rows: DataFrame) -> tuple[DataFrame, ManagedFolder]:
    spark = rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "intermediate"))
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder
