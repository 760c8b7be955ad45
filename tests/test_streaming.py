"""Tests that streaming price alerts stay correct across query restarts, revisions and out-of-order updates."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from arpent import schemas
from arpent.schemas import TableSpec
from arpent.sources.inputs import stream_input
from arpent.streaming import run_available_now, prices
from tests.awkward import TIMESTAMPS
from tests.support import make_arrow_table, to_sorted_tuples


def make_input_dir(data_dir: Path, spec: TableSpec) -> Path:
    input_dir = data_dir / f"{spec.name}.parquet"
    input_dir.mkdir(parents=True)
    return input_dir


def test_revision_retracts_alert_and_late_update_does_not_restore_it(
    spark, warehouse, tmp_path
):
    input_dir = make_input_dir(tmp_path, schemas.PRICE_UPDATES)

    def ingest_and_read_alerts(
        *updates: tuple[int, int, float], year: int = 2023
    ) -> list[tuple]:
        common_fields = {
            "code_postal": "75001",
            "annee": year,
            "sent_at": TIMESTAMPS[0],
        }
        rows = [
            common_fields | dict(zip(("update_id", "mois", "prix_m2_median"), update))
            for update in updates
        ]
        pq.write_table(
            make_arrow_table(schemas.PRICE_UPDATES, rows),
            input_dir / f"{updates[0][0]}.parquet",
        )
        run_available_now(
            prices.maintain_alerts(
                stream_input(spark, str(tmp_path), schemas.PRICE_UPDATES), warehouse
            )
        )
        return to_sorted_tuples(
            warehouse.table(schemas.LIVE_ALERTS).read(), "mois", "variation_pct"
        )

    assert ingest_and_read_alerts((1, 1, 100), (2, 2, 110)) == [(2, 10)]
    assert ingest_and_read_alerts((9, 1, 109)) == []
    assert ingest_and_read_alerts((5, 1, 50)) == []

    assert ingest_and_read_alerts((20, 1, 100), (21, 3, 50), year=2022) == [(3, -50)]
    files_before = warehouse.table(schemas.LIVE_ALERTS).read(2022).inputFiles()
    assert ingest_and_read_alerts((30, 1, 100)) == [(2, 10), (3, -50)]
    assert warehouse.table(schemas.LIVE_ALERTS).read(2022).inputFiles() == files_before
