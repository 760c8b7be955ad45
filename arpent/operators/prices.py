"""Price statistics by location and period. Mean prices are averages of ``prix_m2``, and all medians are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import price_per_m2, round_half_up
from arpent.functions.periods import year_and_month
from arpent.functions.postal import is_in_city
from arpent.operators.cleaning import passes_cleaning_checks
from arpent.operators.quantiles import aggregate_with_median, aggregate_with_quantiles
from arpent.rules import DEFAULT_RULES, City, Rules
from arpent.schemas import PRICE_KEY, PRICE_MEASURES, SUMMARY_KEY

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

_MEAN_PRICE = "avg(prix_m2) AS prix_m2_moyen"
_MEAN_AREA = "avg(surface_reelle_bati) AS surface_moyenne"
MEAN_MIN_MAX_EXPRS = (
    _MEAN_PRICE,
    "min(prix_m2) AS prix_m2_min",
    "max(prix_m2) AS prix_m2_max",
)


def compute_district_price_stats(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the six unrounded price measures from cleaned sales, grouped by district and the ``by`` columns."""
    keys = [*by, "arrondissement", "code_postal"]
    return aggregate_with_median(sales, keys, *MEAN_MIN_MAX_EXPRS, _MEAN_AREA).select(
        *keys, *PRICE_MEASURES
    )


def compute_district_monthly_stats(sales: DataFrame) -> DataFrame:
    """Compute district price statistics per ``annee`` and ``mois`` of sale, excluding sales with a null date."""
    dated_sales = sales.filter("date_mutation IS NOT NULL").withColumns(
        year_and_month()
    )
    return compute_district_price_stats(dated_sales, by=["annee", "mois"])


def with_period(stats: DataFrame, year: int, month: int = 1) -> DataFrame:
    """Add a constant year and month so that annual statistics can be stored in a table keyed by month."""
    return stats.withColumns({"annee": F.lit(year), "mois": F.lit(month)})


def select_year(
    stats: DataFrame, year: int, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return stats.filter(F.col("annee") == year).select(*columns)


def compute_global_price_stats(
    raw: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the raw and valid row counts per group, and the median and mean price of the valid rows."""
    priced = raw.withColumn(
        "prix_m2", F.when(passes_cleaning_checks(rules), price_per_m2())
    )
    stats = aggregate_with_quantiles(
        priced,
        by,
        "prix_m2",
        {"prix_median_global": 0.5},
        "count(*) AS raw_count",
        "count(prix_m2) AS total_transactions",
        "avg(prix_m2) AS prix_moyen_global",
    )
    return stats.select(
        *by,
        "raw_count",
        "total_transactions",
        "prix_median_global",
        "prix_moyen_global",
    )


def compute_city_district_stats(sales: DataFrame, cities: Sequence[City]) -> DataFrame:
    """Compute yearly prices per district of ``cities``, with the ratio of the district median to the city median."""
    city_base = F.coalesce(
        *(F.when(is_in_city(city=city), city.base_code) for city in cities)
    )
    # Emit each sale twice: once for its district and once, with a null district, for the city-wide rollup.
    exploded = (
        sales.withColumn("city_base", city_base)
        .filter("city_base IS NOT NULL")
        .selectExpr(
            "*",
            "explode(array(try_cast(code_postal AS int) - city_base, NULL)) AS arrondissement",
        )
    )
    stats = aggregate_with_median(
        exploded, ["city_base", "arrondissement", "snapshot_year"], _MEAN_PRICE
    )
    city_median = "max(IF(arrondissement IS NULL, prix_m2_median, NULL)) OVER (PARTITION BY city_base, snapshot_year)"
    return stats.selectExpr(
        "*", f"prix_m2_median / {city_median} AS ratio_to_city"
    ).filter("arrondissement IS NOT NULL")


def compute_price_percentiles(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_with_quantiles(
        sales, keys, "prix_m2", PERCENTILES, "count(*) AS nb_transactions"
    )


def explode_geo_levels(df: DataFrame) -> DataFrame:
    """Expand each row to the postal code, department and national levels, identified by ``niveau``."""
    return df.selectExpr(
        "* EXCEPT (dept, code_postal)",
        "stack(3, 'postal', dept, code_postal, 'dept', dept, NULL, 'national', NULL, NULL)"
        " AS (niveau, dept, code_postal)",
    )


def compute_national_rollup(sales: DataFrame) -> DataFrame:
    """Compute yearly prices per geographic level from individual sales, since medians cannot be re-aggregated."""
    return aggregate_with_median(
        explode_geo_levels(sales),
        ["snapshot_year", "niveau", "dept", "code_postal"],
        _MEAN_PRICE,
    )


def compute_room_count_stats(sales: DataFrame) -> DataFrame:
    """Compute the share of sales, median price and mean area per room-count bucket (``pieces``), district and year."""
    rooms_col = "nombre_pieces_principales"
    room_bucket = F.expr(
        f"CASE WHEN {rooms_col} >= 5 THEN '5+' WHEN {rooms_col} >= 1 THEN string({rooms_col}) ELSE 'inconnu' END"
    )
    keys = ["snapshot_year", "arrondissement", "pieces"]
    return aggregate_with_median(
        sales.withColumn("pieces", room_bucket), keys, _MEAN_AREA
    ).selectExpr(
        *keys,
        "nb_transactions",
        "100D * nb_transactions / sum(nb_transactions) OVER (PARTITION BY snapshot_year, arrondissement) AS share_pct",
        "prix_m2_median",
        "surface_moyenne",
    )


def compute_price_histogram(
    sales: DataFrame, bin_width: int = 1000, last_bin_start: int = 30_000
) -> DataFrame:
    """Compute a ``prix_m2`` histogram with cumulative percentages per district and year. The last bin is open-ended."""
    bin_sql = f"int(floor(least(prix_m2, {last_bin_start}) / {bin_width}) * {bin_width}) AS band_from"
    counts = sales.groupBy(*exprs("snapshot_year", "arrondissement", bin_sql)).agg(
        *exprs("count(*) AS nb_transactions")
    )
    window = Window.partitionBy("snapshot_year", "arrondissement")
    sale_count = F.sum("nb_transactions")
    return counts.withColumn(
        "cumulative_pct",
        sale_count.over(window.orderBy("band_from")) * 100.0 / sale_count.over(window),
    )


def monthly_summary(sales: DataFrame, *aggregates: str) -> DataFrame:
    """Compute the sale count, mean price (in whole euros) and median price per postal code, town and month.

    Expects the output of ``filter_priced_sales``. Null keys and different spellings of a town form their own
    groups. Additional ``aggregates`` appear before the count in the output.
    """
    mean_price = (
        round_half_up(F.avg("prix_m2"), 0).cast("decimal(17,0)").alias("prix_moyen_m2")
    )
    return aggregate_with_quantiles(
        sales,
        SUMMARY_KEY,
        "prix_m2",
        {"prix_median_m2": 0.5},
        *aggregates,
        "count(*) AS nb_transactions",
        mean_price,
    )


def compute_rounded_medians(
    sales: DataFrame, keys: Sequence[str], sql_type: str = "decimal(18,2)"
) -> DataFrame:
    """Compute each group's count and median, rounded to cents so rankings and trends ignore floating-point noise."""
    medians = aggregate_with_median(sales, keys)
    return medians.withColumn(
        "prix_m2_median", round_half_up("prix_m2_median").cast(sql_type)
    )


def reconcile_prices(sales: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Compare the monthly count and median of cleaned sales with the stored values, and add a ``status`` per key."""
    dated_sales = sales.filter("date_mutation IS NOT NULL").withColumns(
        year_and_month()
    )
    computed = compute_rounded_medians(dated_sales, PRICE_KEY).toDF(
        *PRICE_KEY, "nb_sales", "median_sales"
    )
    stored = stored_prices.selectExpr(
        *PRICE_KEY,
        "bigint(nb_transactions) AS nb_stored",
        "prix_m2_median AS median_stored",
        "true AS is_stored",
    )
    status_sql = """
        CASE
            WHEN is_stored IS NULL THEN 'missing'
            WHEN nb_sales IS NULL THEN 'orphan'
            WHEN nb_sales = nb_stored AND median_sales = median_stored THEN 'equal'
            ELSE 'differs'
        END
    """
    return (
        computed.join(stored, list(PRICE_KEY), "full")
        .withColumn("status", F.expr(status_sql))
        .drop("is_stored")
    )
