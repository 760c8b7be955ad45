"""Run metadata and the step journal used to resume interrupted runs."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.periods import audit_timestamp, utc_now
from arpent.sources import filesystem
from arpent.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Restarting with the same ``id`` and inputs resumes it; otherwise all steps are rerun."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if not filesystem.is_safe_path_segment(self.id):
            raise ValueError(
                f"A run id names folders, so it takes only letters, digits, '-' and '_': {self.id!r}"
            )

    def stamp(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add ``run_id`` and the run's start time as audit columns."""
        return df.withColumns(
            {
                "run_id": F.lit(self.id),
                timestamp_column: audit_timestamp(self.started_at),
            }
        )


def run_once(
    warehouse: Warehouse,
    run: Run,
    step: str,
    fingerprint: str,
    action: Callable[[], object],
) -> None:
    """Execute a step unless this run has already completed it with the same input ``fingerprint``.

    A step is marked complete only after its writes finish, so partial output from an interrupted step is never
    treated as its result. Such a step is rerun and must overwrite its earlier output.
    """
    marker_path = f"{warehouse.root}/journal/{run.id}/{step}"
    stored_fingerprint = filesystem.read_text(warehouse.spark, marker_path)
    if stored_fingerprint == fingerprint:
        log.info("Run %s: %s is already done", run.id, step)
        return
    if stored_fingerprint:
        log.warning(
            "Run %s: the source or the options have changed since %s was done",
            run.id,
            step,
        )
        filesystem.write_text(warehouse.spark, marker_path, "")
    log.info("Run %s: starting %s", run.id, step)
    action()
    filesystem.write_text(warehouse.spark, marker_path, fingerprint)
