"""Record linkage between snapshots of a source file whose sale IDs are not stable across snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import nan_to_null
from arpent.operators.history import get_snapshot_years
from arpent.operators.ordered import OrderedGroups
from arpent.operators.skew import join_lookup, materialize_lookup
from arpent.schemas import DELIVERED_COLUMNS
from arpent.scratch import materialize

_SALE_KEYS = ["snapshot_year", "reissued", "id_mutation"]
_CONTENT_COLUMNS = [column for column in DELIVERED_COLUMNS if column != "id_mutation"]
# Composite keys that are nearly unique per sale. Correcting any two columns leaves at least one key unchanged.
_MATCH_KEYS = (
    ("id_parcelle", "date_mutation"),
    ("id_parcelle", "valeur_fonciere"),
    ("id_parcelle", "lot_numero"),
    ("id_parcelle", "lot_numero", "date_mutation"),
    ("id_parcelle", "surface_reelle_bati"),
    ("nom_commune", "date_mutation", "valeur_fonciere"),
    ("nom_commune", "date_mutation", "surface_reelle_bati"),
    ("adresse_nom_voie", "valeur_fonciere"),
    ("adresse_nom_voie", "date_mutation"),
    ("longitude", "latitude"),
)
# Thresholds on the number of agreeing and conflicting columns for two rows to match as the same property and sale.
_MIN_AGREEMENTS, _MAX_CONFLICTS = 5, 3


def link_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each sale in ``after`` with its row count (``nb_lignes``) and its ID in ``before`` (``previous_mutation``).

    Exact content matches are linked first, with duplicates paired in ID order. The rest are linked on match keys
    that identify exactly one sale on each side, avoiding pairwise comparisons on frequent values. Only mutual
    best matches are kept. Unmatched sales are treated as new.
    """
    before = before.filter(F.col("snapshot_year").isin(get_snapshot_years(after)))
    df = before.selectExpr("*", "false AS reissued").unionByName(
        after.selectExpr("*", "true AS reissued")
    )
    df = df.withColumns(
        {
            name: nan_to_null(name)
            for name in _CONTENT_COLUMNS
            if DELIVERED_COLUMNS[name] == "double"
        }
    )
    row_hash = F.xxhash64(*_CONTENT_COLUMNS, *map(F.isnull, _CONTENT_COLUMNS)).cast(
        "decimal(20,0)"
    )
    sales = df.groupBy(*_SALE_KEYS).agg(
        F.count("*").alias("nb_lignes"), F.sum(row_hash).alias("content")
    )

    content_groups = OrderedGroups.of(
        materialize(sales), ["snapshot_year", "reissued", "content"], ["id_mutation"]
    )
    matched = materialize(
        content_groups.with_rank("twin")
        .to_frame()
        .groupBy("snapshot_year", "content", "twin")
        .agg(*exprs(*_old_and_new_exprs("id_mutation"), "max(nb_lignes) AS nb_lignes"))
    )
    unmatched = matched.filter("old IS NULL OR new IS NULL")
    unmatched = unmatched.selectExpr(
        "snapshot_year", "old IS NULL AS reissued", "coalesce(old, new) AS id_mutation"
    )
    fuzzy_matches = _link_by_match_keys(
        join_lookup(df, materialize_lookup(unmatched), _SALE_KEYS, "left_semi")
    )
    linked = matched.filter("new IS NOT NULL").join(
        fuzzy_matches, ["snapshot_year", "new"], "left"
    )
    return linked.selectExpr(
        "snapshot_year",
        "new AS id_mutation",
        "nb_lignes",
        "coalesce(old, corrected) AS previous_mutation",
    )


def _old_and_new_exprs(expr: str) -> list[str]:
    return [
        f"min({expr}) FILTER (WHERE NOT reissued) AS old",
        f"min({expr}) FILTER (WHERE reissued) AS new",
    ]


def _link_by_match_keys(df: DataFrame) -> DataFrame:
    """Return mutual best matches between reissued sale IDs (``new``) and previous sale IDs (``corrected``)."""
    key_hashes = [
        f"IF({' AND '.join(f'{name} IS NOT NULL' for name in columns)}, xxhash64({index}, {', '.join(columns)}), NULL)"
        for index, columns in enumerate(_MATCH_KEYS)
    ]
    row_hash = f"xxhash64({', '.join(_CONTENT_COLUMNS)})"
    is_one_to_one = " AND ".join(
        f"min(id_mutation) FILTER (WHERE {side}) = max(id_mutation) FILTER (WHERE {side})"
        for side in ("reissued", "NOT reissued")
    )
    candidates = (
        df.selectExpr(
            "*",
            f"explode(array_compact(array({row_hash}, {', '.join(key_hashes)}))) AS clue",
        )
        .groupBy("snapshot_year", "clue")
        .agg(
            *exprs(
                *_old_and_new_exprs(
                    f"struct(id_mutation, {', '.join(_CONTENT_COLUMNS)})"
                ),
                f"{is_one_to_one} AS is_single",
            )
        )
    )
    agreements, conflicts = (
        " + ".join(
            f"int((old.{name} {op} new.{name}) IS TRUE)" for name in _CONTENT_COLUMNS
        )
        for op in ("=", "!=")
    )
    is_resale = "old.date_mutation != new.date_mutation AND old.valeur_fonciere != new.valeur_fonciere"
    is_match = f"{agreements} >= {_MIN_AGREEMENTS} AND {conflicts} <= {_MAX_CONFLICTS} AND ({is_resale}) IS NOT TRUE"
    pairs = candidates.filter(f"is_single AND {is_match}")
    scores = pairs.groupBy(
        *exprs(
            "snapshot_year", "old.id_mutation AS corrected", "new.id_mutation AS new"
        )
    ).count()
    best_matches = [
        scores.groupBy("snapshot_year", source).agg(
            F.expr(f"min_by({target}, struct(-count, {target})) AS {target}")
        )
        for source, target in (("new", "corrected"), ("corrected", "new"))
    ]
    return best_matches[0].join(best_matches[1], ["snapshot_year", "new", "corrected"])
