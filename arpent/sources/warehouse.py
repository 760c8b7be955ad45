"""The warehouse: a directory of output tables and text reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arpent.schemas import TableSpec
from arpent.sources import filesystem
from arpent.sources.table import ParquetTable


class MarketMismatchError(ValueError):
    """A run would mix its data with, or overwrite, that of another market."""


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{spec.name}", spec)

    def claim(self, market: str) -> None:
        """Record the warehouse's market, or raise ``MarketMismatchError`` if a different one is already recorded."""
        marker_path = f"{self.root}/market.txt"
        existing_market = filesystem.read_text(self.spark, marker_path)
        if not existing_market:
            filesystem.write_text(self.spark, marker_path, market)
        elif existing_market != market:
            raise MarketMismatchError(
                f"{self.root} holds {existing_market}. Use another warehouse for {market}."
            )

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def write_report(self, name: str, lines: DataFrame) -> None:
        """Write a single text column as the report ``name``, overwriting any previous version."""
        lines.write.mode("overwrite").text(self.report_path(name))
