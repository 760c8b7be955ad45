"""Land parcel attributes and groups of parcels linked by shared sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.components import connected_components
from arpent.operators.skew import (
    join_lookup,
    large_groups,
    max_group_rows,
    materialize_lookup,
)
from arpent.scratch import materialize


def group_linked_parcels(raw: DataFrame) -> DataFrame:
    """Return each parcel with its group id (the group's lowest parcel id) and the group's parcel and sale counts.

    Each parcel in a sale is linked to the sale's lowest parcel id, its *anchor*. This gives the same connected
    components as linking all pairs, with only one edge per parcel. Each sale is counted once, at its anchor.
    """
    sale_parcels = (
        raw.filter("id_parcelle IS NOT NULL")
        .select("id_mutation", "id_parcelle")
        .distinct()
    )
    anchors = sale_parcels.groupBy("id_mutation").agg(
        F.expr("min(id_parcelle) AS anchor")
    )
    edges = materialize(
        join_lookup(sale_parcels, anchors, ["id_mutation"], "inner")
        .groupBy("id_parcelle", "anchor")
        .count()
    )

    components = connected_components(
        edges.selectExpr("id_parcelle AS a", "anchor AS b")
    )
    parcels = edges.groupBy("id_parcelle").agg(
        F.expr("sum(IF(id_parcelle = anchor, count, 0)) AS anchored_sales")
    )
    members = materialize(
        parcels.join(components, F.expr("id_parcelle = node"), "left").selectExpr(
            "id_parcelle",
            "anchored_sales",
            "coalesce(component, id_parcelle) AS component",
        )
    )
    groups = members.groupBy("component").agg(
        *exprs(
            "min(id_parcelle) AS group_id",
            "count(*) AS nb_parcelles",
            "sum(anchored_sales) AS nb_mutations",
        )
    )
    return join_lookup(members, groups, ["component"]).select(
        "id_parcelle", "group_id", "nb_parcelles", "nb_mutations"
    )


def parcel_register(raw: DataFrame) -> DataFrame:
    """Return each parcel's row, sale and lot counts, and its latest sale, address, position and land area.

    Related fields come from the same row: the latest where they are populated, with ties broken by highest value.
    This aggregation sorts each partition, so the input is first repartitioned in proportion to its row count.
    """
    spark, key = raw.sparkSession, "id_parcelle"
    df = raw.filter(f"{key} IS NOT NULL")
    row_limit = max_group_rows(spark)
    total_rows, largest_group_size = (
        df.groupBy(key)
        .count()
        .selectExpr("zeroifnull(sum(count))", "zeroifnull(max(count))")
        .first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // row_limit + 1
    )
    if largest_group_size <= row_limit:
        return _aggregate_parcel_attributes(df.repartition(num_partitions, key))

    hot_keys = materialize_lookup(large_groups(df, [key]))
    non_skewed = df.join(hot_keys, key, "left_anti").repartition(num_partitions, key)
    skewed = df.join(hot_keys, key, "left_semi").repartition(num_partitions)
    return _aggregate_parcel_attributes(non_skewed).union(
        _aggregate_parcel_attributes(skewed, fits_a_task=False)
    )


def _aggregate_parcel_attributes(df: DataFrame, fits_a_task: bool = True) -> DataFrame:
    def count_distinct_sql(column: str) -> str:
        # Two distinct counts triple the rows and shuffle them twice. collect_set avoids that but must fit in memory.
        return (
            f"bigint(size(collect_set({column})))"
            if fits_a_task
            else f"count(DISTINCT {column})"
        )

    def latest_values_sql(columns: str, condition: str, alias: str) -> str:
        return f"max(struct(date_mutation, id_mutation, {columns})) FILTER (WHERE {condition}) AS {alias}"

    by_parcel = df.groupBy("id_parcelle")
    aggregates = exprs(
        "count(*) AS nb_lignes",
        f"{count_distinct_sql('id_mutation')} AS nb_mutations",
        f"{count_distinct_sql('lot_numero')} AS nb_lots",
        latest_values_sql("valeur_fonciere", "true", "sale"),
        latest_values_sql(
            "adresse_nom_voie, adresse_numero",
            "adresse_nom_voie IS NOT NULL",
            "address",
        ),
        latest_values_sql(
            "longitude, latitude",
            "longitude IS NOT NULL AND latitude IS NOT NULL",
            "place",
        ),
        latest_values_sql("surface_terrain", "surface_terrain IS NOT NULL", "land"),
    )
    return by_parcel.agg(*aggregates).selectExpr(
        "* EXCEPT (sale, address, place, land)",
        "sale.id_mutation AS last_mutation",
        "sale.date_mutation",
        "sale.valeur_fonciere",
        "address.adresse_nom_voie",
        "address.adresse_numero",
        "place.longitude",
        "place.latitude",
        "land.surface_terrain",
    )
