"""Change tracking across source file snapshots and revisions of statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import finite_or_null, nan_to_null, price_per_m2
from arpent.operators.ordered import OrderedGroups
from arpent.schemas import PRICE_KEY

UPDATE_ORDER = ("sent_at", "update_id")


def get_snapshot_years(df: DataFrame) -> list[int]:
    """Return the distinct snapshot years in ascending order."""
    return sorted(
        row.snapshot_year for row in df.select("snapshot_year").distinct().collect()
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the sales added, removed or changed in ``after``, for the snapshot years that it covers.

    A sale's rows are compared as multisets over all columns. Both snapshots are counted in one aggregation
    to avoid a many-to-many join on sales with many rows.
    """
    before = before.filter(F.col("snapshot_year").isin(get_snapshot_years(after)))
    combined = before.selectExpr("*", "false AS reissued").unionByName(
        after.selectExpr("*", "true AS reissued")
    )
    counts = combined.groupBy(*after.columns).agg(
        *exprs("count_if(NOT reissued) AS old", "count_if(reissued) AS new")
    )
    sales = (
        counts.withColumn("price", finite_or_null("valeur_fonciere"))
        .groupBy("snapshot_year", "id_mutation")
        .agg(
            *exprs(
                "CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'"
                " WHEN bool_or(old != new) THEN 'changed' END AS status",
                "sum(old) AS nb_before",
                "sum(new) AS nb_after",
                "max(IF(old > 0, price, NULL)) AS prix_before",
                "max(IF(new > 0, price, NULL)) AS prix_after",
            )
        )
    )
    return sales.filter("status IS NOT NULL")


def compare_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each row of a price table after an upsert with its previous count and median.

    ``status`` is ``inserted``, ``changed``, ``same``, or ``stale`` for a row that the upsert did not write.
    """
    previous = before.selectExpr(
        *PRICE_KEY,
        "nb_transactions AS nb_before",
        "prix_m2_median AS median_before",
        "array(updated_at) AS written",
    )
    status_expr = """
        CASE
            WHEN written IS NULL THEN 'inserted'
            WHEN written[0] <=> updated_at THEN 'stale'
            WHEN nb_before <=> nb_transactions AND median_before <=> prix_m2_median THEN 'same'
            ELSE 'changed'
        END AS status
    """
    return after.join(previous, list(PRICE_KEY), "left").selectExpr(
        *PRICE_KEY,
        "nb_before",
        "median_before",
        "nb_transactions",
        "prix_m2_median",
        status_expr,
    )


def deduplicate_trends(history: DataFrame) -> DataFrame:
    """Return the latest row per district and month, with the total row count and the number of distinct versions."""
    keys = ["arrondissement", "annee", "mois"]
    versions = history.groupBy(
        *keys, "prix_courant", "prix_precedent", "variation_pct"
    ).agg(*exprs("count(*) AS copies", "max(struct(created_at, id)) AS written"))
    record_expr = "struct(written.id, prix_courant, prix_precedent, variation_pct, written.created_at)"
    latest = versions.groupBy(*keys).agg(
        *exprs(
            f"max_by({record_expr}, written) AS latest",
            "sum(copies) AS nb_copies",
            "count(*) AS nb_versions",
        )
    )
    return latest.select(*keys, "latest.*", "nb_copies", "nb_versions")


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of each key's median, with a validity interval per version.

    An update with an unchanged median extends the current version. Redelivered updates are deduplicated.
    """
    unique_updates = (
        updates.dropna(subset=list(PRICE_KEY))
        .select(
            *PRICE_KEY, *UPDATE_ORDER, nan_to_null("prix_m2_median").alias("median")
        )
        .distinct()
    )
    # Wrap the median in a struct to distinguish a null previous median from no previous update.
    versioned = (
        OrderedGroups.of(unique_updates, PRICE_KEY, UPDATE_ORDER)
        .with_previous("previous", F.struct("median"))
        .with_running_total("number", F.expr("int(NOT previous <=> struct(median))"))
        .to_frame()
    )
    # Emit each update for its own version and for the previous one, where it determines valid_to.
    exploded = versioned.selectExpr(
        "*", "explode(array(int(number), int(number) - 1)) AS version"
    ).filter("version > 0")
    return exploded.groupBy(*PRICE_KEY, "version").agg(
        *exprs(
            "max(median) FILTER (WHERE version = number) AS prix_m2_median",
            "min(sent_at) FILTER (WHERE version = number) AS valid_from",
            "min(sent_at) FILTER (WHERE version < number) AS valid_to",
            "count_if(version = number) AS nb_updates",
        )
    )


def join_price_as_of_load(stored_sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each stored sale to the latest valid median sent for its postal code as of its load time.

    This as-of join unions sales and updates into one timeline and forward-fills the updates, avoiding
    a many-to-many join on postal code.
    """
    valid_updates = updates.filter(
        "code_postal IS NOT NULL AND prix_m2_median > 0 AND prix_m2_median < double('inf')"
    )
    update_events = valid_updates.selectExpr(
        "code_postal",
        "sent_at AS moment",
        "false AS is_sale",
        "update_id AS id",
        "prix_m2_median",
    ).distinct()
    sale_events = stored_sales.select(
        *exprs("code_postal", "created_at AS moment", "true AS is_sale", "id"),
        F.when(
            F.expr("valeur_fonciere > 0 AND surface_reelle_bati > 0"), price_per_m2()
        ).alias("prix_m2"),
    )
    timeline = sale_events.unionByName(update_events, allowMissingColumns=True)
    matched = (
        OrderedGroups.of(timeline, ["code_postal"], ["moment", "is_sale", "id"])
        .with_previous(
            "known",
            F.expr("IF(is_sale, NULL, struct(id AS update_id, prix_m2_median))"),
        )
        .to_frame()
    )
    return matched.filter("is_sale").selectExpr(
        "id",
        "code_postal",
        "known.update_id",
        "known.prix_m2_median",
        "prix_m2 / known.prix_m2_median AS ratio",
    )
