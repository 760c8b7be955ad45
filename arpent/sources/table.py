"""A warehouse table stored as a plain Parquet directory that any Spark job can read, with append, overwrite and upsert."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arpent.operators.constraints import (
    conform_to_schema,
    validate_and_count,
    require_valid,
)
from arpent.operators.merge import upsert_by_key
from arpent.schemas import TableSpec
from arpent.scratch import materialized
from arpent.sources import filesystem

PartitionValues = Sequence[int | str]
# Repartitions rows across the write tasks.
Layout = Callable[[DataFrame], DataFrame]


class UnfinishedWriteError(RuntimeError):
    """The requested rows are affected by an in-progress or interrupted write."""


class _StagedWrite(NamedTuple):
    """Rows staged at ``path`` to overwrite ``folder``: all of it, or if ``dynamic`` only the partitions they contain."""

    path: str
    dynamic: bool
    folder: PartitionValues


class ParquetTable:
    """A Parquet directory with a declared schema. Each partition supports one writer at a time.

    Every write casts its rows to the declared types and fails on a value that does not fit. Overwrites are first
    staged in full in ``<path>.state``, so a failure while computing the rows leaves the table unchanged. They are
    then committed under a pending flag: if the commit is interrupted, reads fail until the next write completes it.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._staging = f"{self.path}.state/staged"
        self._creating_flags = f"{self.path}.state/creating"

    def exists(self, *folder: int | str) -> bool:
        return filesystem.exists(self.spark, self._folder_path(folder))

    def is_new(self, *folder: int | str) -> bool:
        """Return whether the table or partition was never written, or its first write did not complete."""
        return not self.exists(*folder) or self._folder_names(
            folder
        ) in self._half_created(folder)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {self.spec.spark_type(column)}) AS `{column}`"
            for column in self.spec.columns
        )
        return self.spark.range(1).filter("false").selectExpr(*null_exprs)

    def read(self, *folder: int | str) -> DataFrame:
        """Read the table, or one partition given by its leading partition values without listing the others.

        A table or partition that was never written is empty. A partially written one raises ``UnfinishedWriteError``.
        """
        if self._pending(folder) or self._half_created(folder):
            raise UnfinishedWriteError(
                f"{self._folder_path(folder)} is half written: restart the job that writes it."
            )
        if not self.exists(*folder):
            return self.empty()
        df = (
            self.spark.read.schema(self.spec.ddl)
            .option("basePath", self.path)
            .parquet(self._folder_path(folder))
        )
        return df.selectExpr(*(f"`{column}`" for column in self.spec.columns))

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._save(conform_to_schema(rows, self.spec), mode="append")

    def insert(self, rows: DataFrame) -> None:
        """Append all rows or none. Raises ``ConstraintError`` if the result would violate a table constraint."""
        require_valid(rows, self.spec)
        if self.spec.key and self.exists():
            require_valid(
                self.read().unionByName(conform_to_schema(rows, self.spec)), self.spec
            )
        self.append(rows)

    def replace(self, rows: DataFrame, *folder: int | str) -> None:
        """Overwrite the table, or one partition given by its leading partition values, even if ``rows`` is empty."""
        self._overwrite(conform_to_schema(rows, self.spec), folder, dynamic=False)

    def is_complete(self) -> bool:
        """Return whether a full-table write has completed, based on the ``_SUCCESS`` marker."""
        return filesystem.exists(self.spark, f"{self.path}/_SUCCESS")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwrite(conform_to_schema(rows, self.spec), (), dynamic=True)

    def upsert(
        self, rows: DataFrame, version: Sequence[str] = (), preserve: Sequence[str] = ()
    ) -> int:
        """Upsert ``rows`` as described in ``upsert_by_key`` and return the incoming row count.

        Only partitions with incoming rows are read and rewritten. Without ``version`` columns, duplicate incoming keys
        raise ``ConstraintError``. The key must include the partition columns, or an existing row could be missed.
        """
        partition_columns = self.spec.partition_by
        if not self.spec.key or not set(partition_columns) <= set(self.spec.key):
            raise ValueError(
                f"An upsert into {self.spec.name} needs a key that includes its partition columns."
            )
        self.recover()
        with materialized(rows.select(*self.spec.columns)) as batch_df:
            partition_counts = (
                batch_df.groupBy(*partition_columns).count().collect()
                if version
                else validate_and_count(batch_df, self.spec, partition_columns)
            )
            existing_df = self.read().filter(self._in_folders(partition_counts))
            incoming_df = conform_to_schema(batch_df, self.spec)
            self._stage_and_copy(
                upsert_by_key(
                    existing_df, incoming_df, self.spec.key, version, preserve
                ),
                (),
                dynamic=True,
            )
        return sum(row["count"] for row in partition_counts)

    def rearrange(self, partition_filter: Column, layout: Layout) -> None:
        """Rewrite the partitions matching ``partition_filter`` with a new file layout, keeping the same rows."""
        self.recover()
        rows = self.read().filter(partition_filter)
        self._stage_and_copy(
            rows, (), dynamic=True, layout=layout, row_count=rows.count()
        )

    def recover(self, *folder: int | str) -> None:
        """Commit any staged rows left pending by an interrupted write to the table or the given partition."""
        for staged_write in self._pending(folder):
            self._copy_in(staged_write)

    def _overwrite(
        self, rows: DataFrame, folder: PartitionValues, dynamic: bool
    ) -> None:
        self.recover(*folder)
        if self.is_new(*folder):
            flag_path = f"{self._creating_flags}/{'.'.join(['table', *self._folder_names(folder)])}"
            filesystem.set_flag(self.spark, flag_path)
            self._save(rows, mode="overwrite", folder=folder, dynamic=dynamic)
            filesystem.set_flag(self.spark, flag_path, raised=False)
        else:
            self._stage_and_copy(rows, folder, dynamic)

    def _stage_and_copy(
        self,
        rows: DataFrame,
        folder: PartitionValues,
        dynamic: bool,
        layout: Layout | None = None,
        row_count: int | None = None,
    ) -> None:
        name = ".".join(
            [uuid.uuid4().hex, "parts" if dynamic else "whole", *map(str, folder)]
        )
        staging = filesystem.ManagedFolder(self.spark, f"{self._staging}/{name}")
        try:
            rows.write.parquet(f"{staging.path}/rows")
            if (
                row_count is not None
                and self.spark.read.parquet(f"{staging.path}/rows").count() != row_count
            ):
                raise UnfinishedWriteError(
                    f"The copy of {self.path} does not have its {row_count} rows."
                )
        except Exception:
            staging.remove()
            raise
        filesystem.set_flag(self.spark, f"{staging.path}/pending")
        self._copy_in(_StagedWrite(staging.path, dynamic, folder), layout)
        staging.remove()

    def _copy_in(
        self, staged_write: _StagedWrite, layout: Layout | None = None
    ) -> None:
        rows = self.spark.read.schema(self.spec.ddl).parquet(
            f"{staged_write.path}/rows"
        )
        self._save(
            rows,
            mode="overwrite",
            folder=staged_write.folder,
            dynamic=staged_write.dynamic,
            layout=layout,
        )
        filesystem.set_flag(self.spark, f"{staged_write.path}/pending", raised=False)

    def _pending(self, folder: PartitionValues) -> list[_StagedWrite]:
        """Return the fully staged but uncommitted writes that overlap the given partition."""
        if not filesystem.exists(self.spark, self._staging):
            return []
        pending = []
        for name in filesystem.list_names(self.spark, self._staging):
            path, (_, scope, *target) = f"{self._staging}/{name}", name.split(".")
            if all(map(eq, target, map(str, folder))) and filesystem.is_flag_set(
                self.spark, f"{path}/pending"
            ):
                pending.append(_StagedWrite(path, scope == "parts", target))
        return pending

    def _half_created(self, folder: PartitionValues) -> list[list[str]]:
        """Return the path segments of overlapping partitions where a first write started but no write completed."""
        started_partitions = (
            flag.split(".")[1:]
            for flag in filesystem.list_set_flags(self.spark, self._creating_flags)
        )
        return [
            segments
            for segments in started_partitions
            if all(map(eq, segments, self._folder_names(folder)))
            and not filesystem.exists(
                self.spark, "/".join([self.path, *segments, "_SUCCESS"])
            )
        ]

    def _folder_names(self, folder: PartitionValues) -> list[str]:
        is_path_safe = all(
            filesystem.is_safe_path_segment(str(value)) for value in folder
        )
        if not is_path_safe or len(folder) > len(self.spec.partition_by):
            raise ValueError(f"{folder} does not name a folder of {self.spec.name}.")
        return [
            f"{column}={value}" for column, value in zip(self.spec.partition_by, folder)
        ]

    def _folder_path(self, folder: PartitionValues) -> str:
        return "/".join([self.path, *self._folder_names(folder)])

    def _in_folders(self, partitions: Sequence[Row]) -> Column:
        def build_column_filter(column: str) -> Column:
            values = {partition[column] for partition in partitions}
            return F.col(column).isin(values - {None}) | (
                F.isnull(column) & F.lit(None in values)
            )

        return reduce(
            and_, map(build_column_filter, self.spec.partition_by), F.lit(True)
        )

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        folder: PartitionValues = (),
        dynamic: bool = False,
        layout: Layout | None = None,
    ) -> None:
        static_columns = self.spec.partition_by[: len(folder)]
        subpartition_columns = self.spec.partition_by[len(folder) :]
        # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
        rows = (
            layout(rows)
            if layout
            else rows.hint(
                "rebalance",
                *(subpartition_columns or self.spec.sort_by[:1] or self.spec.key),
            )
        )
        rows = rows.drop(*static_columns)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*subpartition_columns, *self.spec.sort_by)
        writer = rows.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        writer.partitionBy(*subpartition_columns).parquet(self._folder_path(folder))
