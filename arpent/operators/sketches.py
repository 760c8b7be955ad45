"""Statistics from mergeable sketches, which keep shuffle size per group bounded regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.postal import normalize_postal_code
from arpent.schemas import PRICE_KEY

WHOLE_COUNTRY = "ALL"

# A quantile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 10_000
# 2**15 registers give a standard error of 0.6 %.
_HLL_BITS = 15
# Each price bin's upper bound is 1 % above its lower bound, so its midpoint is within 0.5 % of any value in it.
_LOG_BIN_WIDTH = math.log(1.01)


def _per_department_and_country(df: DataFrame, *aggregates: str) -> DataFrame:
    grouped = df.groupingSets(
        [["snapshot_year", "dept"], ["snapshot_year"]], "snapshot_year", "dept"
    )
    totals_df = grouped.agg(
        *exprs(f"IF(grouping(dept) = 1, '{WHOLE_COUNTRY}', dept) AS place", *aggregates)
    )
    return totals_df.withColumn("dept", F.col("place")).drop("place")


def approx_price_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``prix_m2`` per year, by department and nationally."""
    quantiles_expr = (
        f"percentile_approx(prix_m2, array(0.05, 0.5, 0.95), {_RANK_ACCURACY})"
    )
    aliased_exprs = (
        f"{quantiles_expr}[{index}] AS {name}"
        for index, name in enumerate(("p05", "p50", "p95"))
    )
    return _per_department_and_country(
        sales_df, "count(*) AS nb_transactions", *aliased_exprs
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct sale and parcel counts per year with HyperLogLog, by department and nationally."""
    dept_sketches_df = df.groupBy("snapshot_year", "dept").agg(
        *exprs(
            "count(*) AS size",
            f"hll_sketch_agg(id_mutation, {_HLL_BITS}) AS sales",
            # The sketch ignores empty strings, so add a prefix to count them like any other id.
            f"hll_sketch_agg('#' || id_parcelle, {_HLL_BITS}) AS parcels",
        )
    )
    merged_df = _per_department_and_country(
        dept_sketches_df,
        "sum(size) AS nb_lignes",
        "hll_union_agg(sales) AS sales",
        "hll_union_agg(parcels) AS parcels",
    )
    # An unmerged sketch's estimate depends on input order. A union with itself makes the estimate deterministic.
    return merged_df.selectExpr(
        "* EXCEPT (sales, parcels)",
        "hll_sketch_estimate(hll_union(sales, sales)) AS nb_mutations",
        "hll_sketch_estimate(hll_union(parcels, parcels)) AS nb_parcelles",
    )


def busiest_streets(raw_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the streets that account for at least ``min_share`` of all rows with an address.

    Partial aggregation reduces each task's output to one row per street, so exact counts cost no more than a sketch.
    """
    addresses_df = raw_df.filter(
        "code_postal IS NOT NULL AND adresse_nom_voie IS NOT NULL"
    )
    street_counts_df = addresses_df.groupBy(
        normalize_postal_code().alias("code_postal"), "adresse_nom_voie"
    ).agg(F.expr("count(*) AS nb_lignes"))
    threshold = street_counts_df.selectExpr(f"sum(nb_lignes) * {min_share}BD").scalar()
    return street_counts_df.filter(F.col("nb_lignes") >= threshold)


def monthly_price_sketches(sales_df: DataFrame) -> DataFrame:
    """Build one sketch per postal code and month, mapping logarithmic price bins to sale counts.

    This is the DDSketch of Masson, Rim and Lee (2019). Its size is bounded by the price range (231 bins per
    order of magnitude), regardless of row count. Sketches merge losslessly by summing their counts.
    """
    price_bin = F.expr(f"int(floor(ln(prix_m2) / {_LOG_BIN_WIDTH}D)) AS bin")
    bin_counts_df = sales_df.groupBy(*PRICE_KEY, price_bin).count()
    sketch = F.expr(
        "map_from_entries(sort_array(collect_list(struct(bin, count)))) AS bins"
    )
    return bin_counts_df.groupBy(*PRICE_KEY).agg(sketch)


def merge_price_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, returning the exact sale count, sketch count and lower median (within 0.5 %)."""
    bin_counts_df = (
        sketches_df.selectExpr(*keys, "posexplode(bins) AS (position, bin, sales)")
        .groupBy(*keys, "bin")
        .agg(*exprs("sum(sales) AS sales", "count_if(position = 0) AS sketches"))
    )
    group_window = Window.partitionBy(*keys)
    reaches_median = F.sum("sales").over(group_window.orderBy("bin")) * 2 >= F.sum(
        "sales"
    ).over(group_window)
    return (
        bin_counts_df.withColumn("past_half", reaches_median)
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(sales) AS nb_transactions",
                "sum(sketches) AS nb_summaries",
                f"exp((min(bin) FILTER (WHERE past_half) + 0.5D) * {_LOG_BIN_WIDTH}D) AS prix_m2_median",
            )
        )
    )
