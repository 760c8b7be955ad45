"""Compaction of the small files that repeated loads leave in a table."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.sources.table import ParquetTable

log = logging.getLogger(__name__)


class PartitionSize(NamedTuple):
    files: int
    bytes: int


def compact_table(
    table: ParquetTable, target_bytes: int = 256 << 20
) -> dict[str, tuple[PartitionSize, PartitionSize]]:
    """Rewrite partitions into sorted files of about ``target_bytes``, and return their sizes before and after.

    A partition is skipped if it has one file, or if its average file size is at least half the target.
    """
    sizes_before = _partition_sizes(table)
    file_offsets, file_counts, total_files = {}, {}, 0
    for partition, size in sizes_before.items():
        if size.files > max(1, 2 * size.bytes // target_bytes):
            file_offsets[partition], file_counts[partition] = total_files, max(
                1, size.bytes // target_bytes
            )
            total_files += file_counts[partition]

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        file_offset, file_count = (
            F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
                _partition_key(table)
            ]
            for mapping in (file_offsets, file_counts)
        )
        return df.repartitionById(
            total_files, file_offset + F.pmod(F.hash(*df.columns), file_count)
        )

    if total_files:
        table.rearrange(
            _partition_key(table).isin(list(file_offsets)), repartition_by_output_file
        )
    sizes_after = _partition_sizes(table) if total_files else sizes_before
    for partition, size in sizes_before.items():
        log.info(
            "%s %s: from %d files of %d bytes to %d of %d",
            table.spec.name,
            partition,
            *size,
            *sizes_after[partition]
        )
    return {
        partition: (size, sizes_after[partition])
        for partition, size in sizes_before.items()
    }


def _partition_key(table: ParquetTable) -> Column:
    """Return a column that encodes each row's partition values as JSON."""
    return F.to_json(F.struct(*table.spec.partition_by), {"ignoreNullFields": "false"})


def _partition_sizes(table: ParquetTable) -> dict[str, PartitionSize]:
    if not table.exists():
        return {}
    files_df = table.read().select(
        _partition_key(table).alias("folder"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    sizes_df = (
        files_df.distinct().groupBy("folder").agg(F.count("*"), F.sum("file_size"))
    )
    return {
        partition: PartitionSize(*size)
        for partition, *size in sorted(sizes_df.collect())
    }
