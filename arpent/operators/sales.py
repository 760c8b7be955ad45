"""Aggregate raw rows into sales. Source files have one row per unit or plot, each repeating the total sale price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import finite_or_null
from arpent.operators.cleaning import clean_sales, filter_plausible_sales
from arpent.operators.ordered import OrderedGroups
from arpent.operators.quantiles import aggregate_with_median
from arpent.operators.skew import (
    join_lookup,
    large_groups,
    max_group_rows,
    materialize_lookup,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.scratch import materialize

DWELLING_TYPES = ("Appartement", "Maison")
_SALE_BUCKETS = 4096


def collapse_sales(raw_df: DataFrame) -> DataFrame:
    """Return one row per sale, with its price counted once and its price per m2 of total dwelling area.

    Rows are shuffled once, by sale id. Only sales too large for one task use a distributed, multi-stage
    aggregation. This call eagerly scans the sale ids to detect them.
    """
    spark = raw_df.sparkSession
    sale_keys = ["id_mutation"]
    max_rows = max_group_rows(spark)
    # A bucket's row count is an upper bound for its sales, and counting by bucket shuffles far less than by sale.
    bucket = F.pmod(F.hash(*sale_keys), _SALE_BUCKETS)
    bucket_sizes = dict(raw_df.groupBy(bucket).count().collect())
    oversized_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > max_rows
    ]
    # Raw rows are wide, so target half the row limit per partition.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        2 * sum(bucket_sizes.values()) // max_rows + 1,
    )
    if not oversized_buckets:
        return _collapse_small_sales(raw_df, num_partitions)

    hot_keys_df = materialize_lookup(
        large_groups(raw_df.filter(bucket.isin(oversized_buckets)), sale_keys)
    )
    small_sales_df = _collapse_small_sales(
        join_lookup(raw_df, hot_keys_df, sale_keys, "left_anti"), num_partitions
    )
    skewed_df = join_lookup(raw_df, hot_keys_df, sale_keys, "left_semi").distinct()
    return small_sales_df.union(
        _aggregate_sale_totals(skewed_df, parcels="count(DISTINCT id_parcelle)")
    )


def _collapse_small_sales(raw_df: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate and aggregate each sale in one task. Sorting makes duplicates and rows of a parcel adjacent."""
    other_cols = (
        raw_df[f"`{name}`"]
        for name in raw_df.columns
        if name not in ("id_mutation", "id_parcelle")
    )
    sale_window = Window.partitionBy("id_mutation").orderBy(
        F.asc_nulls_first("id_parcelle"), *other_cols
    )
    flagged_df = raw_df.repartition(num_partitions, "id_mutation").withColumns(
        {
            "is_first_copy": F.rank().over(sale_window)
            == F.row_number().over(sale_window),
            "starts_parcel": ~F.lag("id_parcelle")
            .over(sale_window)
            .eqNullSafe(F.col("id_parcelle")),
        }
    )
    return _aggregate_sale_totals(
        flagged_df.filter("is_first_copy"), parcels="count_if(starts_parcel)"
    )


def _aggregate_sale_totals(deduplicated_df: DataFrame, parcels: str) -> DataFrame:
    """Compute totals per sale; ``parcels`` is the SQL aggregate expression that counts its distinct parcels."""
    prepared_df = deduplicated_df.withColumns(
        {
            # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which duplicate was kept.
            "price": finite_or_null("valeur_fonciere") + 0,
            "area": finite_or_null("surface_reelle_bati"),
            "is_dwelling": F.col("type_local").isin(*DWELLING_TYPES),
        }
    )
    sales_df = prepared_df.groupBy("id_mutation").agg(
        *exprs(
            "count(*) AS nb_lignes",
            f"{parcels} AS nb_parcelles",
            "min(date_mutation) AS date_mutation",
            "max(price) AS valeur_fonciere",
            "(min(price) < max(price)) IS TRUE AS prix_discordant",
            "count_if(is_dwelling) AS nb_logements",
            "sum(IF(is_dwelling AND area > 0, area, NULL)) AS surface_logements",
        )
    )
    return sales_df.selectExpr(
        "*",
        "IF(valeur_fonciere > 0, valeur_fonciere / surface_logements, NULL) AS prix_m2",
    )


def single_unit_rows(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the row of each sale that has exactly one distinct row of ``rules.property_type``.

    Only for these sales can the price be attributed to the row's own unit. A sale's rows are identical if their
    minimum equals their maximum, a check that needs one shuffle instead of the two for a distinct count.
    """
    row_struct = F.struct(
        *(column for column in raw_df.columns if column != "id_mutation")
    )
    min_max_df = (
        raw_df.filter(F.col("type_local") == rules.property_type)
        .groupBy("id_mutation")
        .agg(F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest"))
    )
    return min_max_df.filter("least = greatest").select("id_mutation", "least.*")


def block_sale_bias(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each district's yearly price statistics for all cleaned rows with those for single-unit sales."""
    keys = ["snapshot_year", "arrondissement"]

    def label_prices(df: DataFrame, population: str) -> DataFrame:
        return clean_sales(df, rules).selectExpr(
            *keys, "prix_m2", f"'{population}' AS population"
        )

    prices_df = label_prices(raw_df, "all").unionByName(
        materialize(label_prices(single_unit_rows(raw_df, rules), "single"))
    )
    stats_df = aggregate_with_median(
        prices_df, [*keys, "population"], "avg(prix_m2) AS mean"
    )
    pivot_exprs = [
        expression
        for population in ("all", "single")
        for expression in (
            f"max(IF(population = '{population}', nb_transactions, 0)) AS nb_{population}",
            f"max(IF(population = '{population}', mean, NULL)) AS mean_{population}",
            f"max(IF(population = '{population}', prix_m2_median, NULL)) AS median_{population}",
        )
    ]
    return stats_df.groupBy(*keys).agg(*exprs(*pivot_exprs))


def repeat_sale_pairs(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pair each resale of a flat with its previous sale. A flat is identified by parcel and lot number."""
    unit_keys = ["id_parcelle", "lot_numero"]
    sale_cols = ["date_mutation", "id_mutation", "valeur_fonciere"]
    sales_df = (
        filter_plausible_sales(single_unit_rows(raw_df, rules), rules)
        .select(*unit_keys, *sale_cols)
        .dropna()
    )
    paired_df = (
        OrderedGroups.of(
            materialize(sales_df), unit_keys, ["date_mutation", "id_mutation"]
        )
        .with_previous("previous", F.struct(*sale_cols))
        .to_frame()
    )
    return paired_df.filter("previous IS NOT NULL").selectExpr(
        "id_mutation",
        "previous.id_mutation AS previous_mutation",
        *unit_keys,
        "date_mutation",
        "datediff(date_mutation, previous.date_mutation) AS days_held",
        "valeur_fonciere / previous.valeur_fonciere AS price_ratio",
    )
