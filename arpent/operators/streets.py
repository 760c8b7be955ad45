"""Fuzzy matching of street names, so that spelling variants do not split comparables and street counts.

Within a postal code, spellings with the same ``normalize_street_name`` result share one *name*. Distinct streets
often differ by a single letter, so a name is treated as a typo of a more frequent one only with supporting
evidence, and their digits must always match. Candidates are generated by equi-joins, avoiding an all-pairs
comparison within each postal code.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.postal import normalize_postal_code
from arpent.functions.text import normalize_street_name
from arpent.operators.components import connected_components
from arpent.operators.skew import join_lookup
from arpent.scratch import materialize

_SPELLING = ("code_postal", "adresse_nom_voie")


def match_streets(
    raw_df: DataFrame, max_edits: int = 2, min_sales_ratio: float = 10
) -> DataFrame:
    """Map each street spelling within a postal code to its canonical spelling, ``voie_canonique``.

    A name is a typo if it shares a parcel with a more frequent name within edit distance ``max_edits``, or if
    it is a one-character deletion of a name with at least ``min_sales_ratio`` times its sales. ``match_kind`` is
    ``canonical``, ``variant`` (another spelling of the same name) or ``typo``. ``nb_lignes`` is the row count
    for the spelling and ``nb_lignes_voie`` is the row count for the whole street.
    """
    usage_df = materialize(
        raw_df.dropna(subset=list(_SPELLING))
        .withColumn("code_postal", normalize_postal_code())
        .groupBy(*_SPELLING, "id_parcelle")
        .agg(*exprs("count(*) AS lines", "count(DISTINCT id_mutation) AS sales"))
    )
    spellings_df = materialize(_describe_spellings(usage_df))
    names_df = spellings_df.select("code_postal", "name_id", "standing").distinct()

    candidates_df = _find_shared_parcel_candidates(usage_df, spellings_df).union(
        _find_deletion_candidates(names_df, min_sales_ratio)
    )
    components_df = connected_components(
        _build_correction_edges(candidates_df, names_df, max_edits)
    )
    return _assign_canonical_names(
        spellings_df.join(components_df, F.expr("name_id = node"), "left")
    )


def _describe_spellings(usage_df: DataFrame) -> DataFrame:
    """Return each spelling with its name's id and ``standing``, a sort key where higher is more likely correct."""
    name_sales_expr = "sum(sales) OVER (PARTITION BY code_postal, name)"
    return (
        usage_df.groupBy(*_SPELLING)
        .agg(*exprs("sum(lines) AS nb_lignes", "sum(sales) AS sales"))
        .withColumn("name", normalize_street_name())
        .selectExpr(
            "*",
            "unhex(sha2(concat(code_postal, '.', name), 224)) AS name_id",
            f"struct({name_sales_expr} AS sales, length(name) AS letters, name) AS standing",
        )
    )


def _find_shared_parcel_candidates(
    usage_df: DataFrame, spellings_df: DataFrame
) -> DataFrame:
    """For parcels with conflicting street names, pair each name with the parcel's highest-ranked name."""
    parcel_keys = ["code_postal", "id_parcelle"]
    names_df = join_lookup(
        usage_df.select(*_SPELLING, "id_parcelle").dropna(), spellings_df, _SPELLING
    )
    parcels_df = names_df.groupBy(*parcel_keys).agg(
        *exprs(
            "max_by(name_id, standing) AS likelier_id",
            "min(name_id) < max(name_id) AS disputed",
        )
    )
    return join_lookup(
        names_df, parcels_df.filter("disputed"), parcel_keys, "inner"
    ).select("name_id", "likelier_id")


def _find_deletion_candidates(names_df: DataFrame, min_sales_ratio: float) -> DataFrame:
    """Find names that are a one-character deletion of a far more frequent name. Deletions are shuffled as hashes."""
    deletions_df = (
        names_df.filter(f"standing.sales >= {min_sales_ratio} AND standing.letters > 0")
        .selectExpr("*", "explode(sequence(1, standing.letters)) AS dropped")
        .selectExpr(
            "xxhash64(code_postal, overlay(standing.name PLACING '' FROM dropped FOR 1)) AS text_hash",
            "name_id AS likelier_id",
            "standing.sales AS likelier_sales",
        )
    )
    matches_df = names_df.selectExpr(
        "*", "xxhash64(code_postal, standing.name) AS text_hash"
    ).join(deletions_df, "text_hash")
    return matches_df.filter(
        f"likelier_sales >= {min_sales_ratio} * standing.sales"
    ).select("name_id", "likelier_id")


def _build_correction_edges(
    candidates_df: DataFrame, names_df: DataFrame, max_edits: int
) -> DataFrame:
    """Build one edge from each confirmed typo to its best correction; multiple edges could merge distinct streets."""
    pairs_df = (
        candidates_df.filter("name_id != likelier_id")
        .distinct()
        .join(names_df, "name_id")
    )
    corrections_df = names_df.selectExpr(
        "name_id AS likelier_id", "standing AS likelier"
    )
    return (
        join_lookup(pairs_df, corrections_df, ["likelier_id"], "inner")
        .filter(
            "regexp_replace(standing.name, '[^0-9]+', '') = regexp_replace(likelier.name, '[^0-9]+', '')"
        )
        .filter(f"levenshtein(standing.name, likelier.name, {max_edits}) > 0")
        .groupBy(F.expr("name_id AS a"))
        .agg(F.expr("max_by(likelier_id, likelier) AS b"))
    )


def _assign_canonical_names(spellings_df: DataFrame) -> DataFrame:
    """Assign each street the most frequent spelling of its highest-ranked name."""
    window = Window.partitionBy(F.coalesce("component", "name_id"))
    canonical = F.expr(
        "max(struct(standing, nb_lignes, length(adresse_nom_voie), adresse_nom_voie))"
    ).over(window)
    return spellings_df.withColumns(
        {"best": canonical, "nb_lignes_voie": F.sum("nb_lignes").over(window)}
    ).selectExpr(
        *_SPELLING,
        "nb_lignes",
        "best.adresse_nom_voie AS voie_canonique",
        "CASE WHEN adresse_nom_voie = best.adresse_nom_voie THEN 'canonical'"
        " WHEN name = best.standing.name THEN 'variant' ELSE 'typo' END AS match_kind",
        "nb_lignes_voie",
    )
