"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns a configured ``DataStreamWriter``. Call ``start()`` on it to run indefinitely, or pass it to
``run_available_now`` to process the available data and stop. Checkpoints are stored in the warehouse, so a job
rebuilt on the same warehouse resumes where it stopped. Spark then replays the unfinished micro-batch, which
is safe because every sink here is idempotent.

No job sets a watermark: sales can arrive years late and must still be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from arpent.schemas import TableSpec
from arpent.sources.warehouse import Warehouse


def build_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, target: TableSpec, mode: str = "append"
) -> DataStreamWriter:
    """Return a stream writer that checkpoints in the warehouse, under the target table's name."""
    checkpoint_path = f"{warehouse.root}/checkpoints/{target.name}"
    return stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
