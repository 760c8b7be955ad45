"""Streaming jobs over price statistics updates, which arrive out of order and may be duplicated.

Each stored row records the version of the update that wrote it, and only a newer update replaces it. This makes
the tables independent of arrival order and batch boundaries without any streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arpent.functions.numbers import round_half_up
from arpent.operators.history import UPDATE_ORDER
from arpent.operators.merge import get_latest_per_key
from arpent.operators.trends import period_variation, variation_alerts
from arpent.plans.loads import PRESERVED_ON_UPDATE, validate_updates
from arpent.plans.runs import Run
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schemas import LIVE_ALERTS, LIVE_MEDIANS, LIVE_PRICES, PRICE_KEY
from arpent.scratch import materialized
from arpent.sources.warehouse import Warehouse
from arpent.streaming import build_checkpointed_writer


def upsert_prices(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest valid update for each key into ``live_prices`` and quarantine invalid updates."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = validate_updates(warehouse, batch_df, Run(f"stream-{batch_id}"))
        latest_df = get_latest_per_key(
            valid_df, PRICE_KEY, UPDATE_ORDER, PRESERVED_ON_UPDATE
        )
        warehouse.table(LIVE_PRICES).upsert(
            latest_df, version=UPDATE_ORDER, preserve=PRESERVED_ON_UPDATE
        )

    return build_checkpointed_writer(updates, warehouse, LIVE_PRICES).foreachBatch(
        upsert_batch
    )


def maintain_alerts(
    updates: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain ``live_alerts`` with large changes between the latest monthly medians of each postal code and year.

    The years affected by a batch are recomputed from ``live_medians``, which always has one row per postal code
    and month. Revising a month therefore also corrects the next month's change, and stale alerts are removed.
    """
    rounded_median = round_half_up("prix_m2_median").try_cast(
        LIVE_MEDIANS.columns["prix_m2_median"]
    )

    def refresh_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        medians_table = warehouse.table(LIVE_MEDIANS)
        alerts_table = warehouse.table(LIVE_ALERTS)
        affected_years = _collect_years(batch_df)
        latest_df = get_latest_per_key(batch_df, PRICE_KEY, UPDATE_ORDER)
        medians_table.upsert(
            latest_df.withColumn("prix_m2_median", rounded_median), version=UPDATE_ORDER
        )
        changes_df = period_variation(
            medians_table.read().filter(F.col("annee").isin(affected_years)),
            series=["code_postal", "annee"],
        )
        with materialized(variation_alerts(changes_df, rules)) as alerts_df:
            alerts_table.replace_partitions(alerts_df)
            for stale_year in filter(
                alerts_table.exists, affected_years - _collect_years(alerts_df)
            ):
                alerts_table.replace(alerts_table.empty(), stale_year)

    keyed_df = updates.select(*LIVE_MEDIANS.columns).dropna(subset=list(PRICE_KEY))
    return build_checkpointed_writer(keyed_df, warehouse, LIVE_ALERTS).foreachBatch(
        refresh_alerts
    )


def _collect_years(df: DataFrame) -> set[int]:
    return {row.annee for row in df.select("annee").distinct().collect()}
