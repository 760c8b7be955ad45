"""Maintain the monthly summary table, which acts as a materialized view over the sales table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.periods import audit_timestamp
from arpent.operators.cleaning import filter_priced_sales
from arpent.operators.prices import monthly_summary
from arpent.operators.skew import join_lookup, materialize_lookup
from arpent.schemas import MONTHLY_SUMMARY, SUMMARY_KEY
from arpent.scratch import materialize
from arpent.sources.warehouse import Warehouse


def create_summary(warehouse: Warehouse, sales_df: DataFrame) -> bool:
    """Create and populate the summary unless a complete one exists. Return whether it was created."""
    if warehouse.table(MONTHLY_SUMMARY).is_complete():
        return False
    refresh_summary(warehouse, sales_df)
    return True


def refresh_summary(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Recompute the full summary and overwrite the table."""
    warehouse.table(MONTHLY_SUMMARY).replace(
        monthly_summary(filter_priced_sales(sales_df))
    )


def refresh_touched_groups(
    warehouse: Warehouse, sales_df: DataFrame, loaded_since: datetime
) -> DataFrame:
    """Incrementally refresh the groups with sales loaded since ``loaded_since`` and return them with ``nb_new``.

    A median cannot be updated from new rows alone, so each affected group is recomputed from all its sales.
    """
    priced_df = filter_priced_sales(sales_df).withColumn(
        "is_new", F.col("created_at") >= audit_timestamp(loaded_since)
    )
    keys_df = materialize_lookup(
        priced_df.filter("is_new").select(*SUMMARY_KEY).distinct()
    )
    groups_df = monthly_summary(
        join_lookup(priced_df, keys_df, SUMMARY_KEY, "left_semi"),
        "count_if(is_new) AS nb_new",
    )
    groups_df = materialize(groups_df)
    warehouse.table(MONTHLY_SUMMARY).upsert(groups_df)
    return groups_df
