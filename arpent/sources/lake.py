"""The raw data lake: all source rows and columns, uncleaned, in Parquet partitioned by ``annee`` and ``dept``.

``annee`` is the year of the source file, never derived from the row's date. Otherwise one misdated row
would overwrite another year's partition.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.postal import department, normalize_postal_code
from arpent.schemas import DELIVERED_COLUMNS, TableSpec
from arpent.sources.table import ParquetTable


def _with_partition_columns(df: DataFrame, year: Column) -> DataFrame:
    return df.withColumns({"annee": year, "dept": department(normalize_postal_code())})


class Lake:
    """A data lake under ``root`` that stores ``columns`` (a mapping of name to SQL type) unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str] = DELIVERED_COLUMNS,
    ) -> None:
        spec = TableSpec(
            "lake",
            {"annee": "int", "dept": "string", **columns},
            partition_by=("annee", "dept"),
        )
        self.columns = columns
        self._table = ParquetTable(spark, root, spec)

    def append(self, df: DataFrame) -> None:
        """Append rows for any ``snapshot_year``; intended for the initial load."""
        self._table.append(_with_partition_columns(df, F.col("snapshot_year")))

    def replace_year(self, df: DataFrame, year: int) -> None:
        """Overwrite a year with a full snapshot, also clearing departments that are absent from ``df``."""
        self._table.replace(_with_partition_columns(df, F.lit(year)), year)

    def replace_departments(self, df: DataFrame) -> None:
        """Load a partial snapshot, overwriting only the ``snapshot_year`` and department partitions in ``df``."""
        self._table.replace_partitions(
            _with_partition_columns(df, F.col("snapshot_year"))
        )

    def read(
        self, year: int | None = None, dept: str | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the lake, optionally filtered by year, department or both.

        A missing partition returns no rows. A missing lake more likely indicates a wrong path, so it raises
        ``FileNotFoundError`` unless ``missing_ok`` is set.
        """
        if not (missing_ok or self._table.exists()):
            raise FileNotFoundError(f"There is no lake at {self._table.path}.")
        if year is None:
            df = self._table.read()
            return df if dept is None else df.filter(F.col("dept") == dept)
        return self._table.read(year) if dept is None else self._table.read(year, dept)
