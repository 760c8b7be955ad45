"""DuckDB SQL equivalents of the queries in ``quality``."""

from arpent.queries.common_sql import (
    HAS_AREA,
    HAS_PRICE,
    IS_DISTRICT,
    IS_VALID_SALE,
    SALE_COLUMNS_SQL,
    SALE_TYPES,
    count_where,
    with_department,
    quality_counts,
    nan_to_null,
)

_NORMALIZED_ROWS = f"""(
    SELECT * REPLACE (
        {nan_to_null("valeur_fonciere")} AS valeur_fonciere,
        {nan_to_null("surface_reelle_bati")} AS surface_reelle_bati)
    FROM {with_department("mutations")})"""

ROW_COUNTS = f"""
SELECT snapshot_year, count(*) AS nb_total, {count_where(IS_VALID_SALE)} AS nb_valides FROM mutations GROUP BY ALL
"""

QUALITY_REPORT = f"""
SELECT *, 100 * nb_valides / nb_total AS taux_validite, taux_validite >= 0.1 AS passed
FROM {quality_counts(_NORMALIZED_ROWS, "snapshot_year")}
"""

FILTER_REJECTION_FUNNEL = f"""
WITH tested AS (
    SELECT snapshot_year, list_transform(
        [type_local = 'Appartement', code_postal LIKE '75%', nature_mutation = 'Vente',
         {IS_DISTRICT}, {HAS_AREA}, {HAS_PRICE}, false], lambda test: coalesce(test, false)) AS passes
    FROM {with_department("mutations")}),
steps AS (
    SELECT snapshot_year, list_position(passes, false) AS failed_at, unnest(range(1, 7)) AS step,
        unnest(['type', 'prefix', 'nature', 'district', 'area', 'price']) AS rule
    FROM tested)
SELECT snapshot_year, step, rule, {count_where("failed_at = step")} AS nb_rejected,
    {count_where("failed_at > step")} AS nb_remaining
FROM steps GROUP BY ALL
"""


def _profile(col_name: str, sql_type: str) -> str:
    value = nan_to_null(col_name) if sql_type == "DOUBLE" else col_name
    max_length = f"max(length({col_name}))" if sql_type == "VARCHAR" else "NULL"
    return f"""
        SELECT snapshot_year, '{col_name}' AS column_name, count(*) AS nb_lignes, count(*) - count({value}) AS nb_missing,
            count(DISTINCT {value}) AS nb_distinct, {max_length} AS max_length
        FROM mutations GROUP BY snapshot_year"""


PROFILE_RAW_COLUMNS = " UNION ALL ".join(
    _profile(col_name, sql_type) for col_name, sql_type in SALE_TYPES.items()
)

QUALITY_BY_DEPARTMENT = f"""
SELECT snapshot_year, dept, count(*) AS nb_total, {count_where("valeur_fonciere IS NULL")} AS nb_sans_prix,
    {count_where("valeur_fonciere <= 10000")} AS nb_prix_aberrant,
    {count_where(f"NOT {HAS_AREA}")} AS nb_surface_aberrante,
    {count_where("year(date_mutation) != snapshot_year")} AS nb_hors_annee,
    count(*) - count(DISTINCT row({SALE_COLUMNS_SQL})) AS nb_doublons
FROM {_NORMALIZED_ROWS} GROUP BY ALL
"""

DUPLICATE_ROW_GROUPS = f"""
SELECT snapshot_year, {SALE_COLUMNS_SQL}, count(*) AS nb_lignes, count(DISTINCT id_mutation) AS nb_mutations,
    min(id_mutation) AS first_mutation
FROM {_NORMALIZED_ROWS} GROUP BY ALL HAVING count(*) > 1
"""

QUALITY_RUN_ANOMALIES = """
WITH runs AS (
    SELECT *, date_run::DATE AS jour, CASE WHEN isfinite(taux_validite) THEN taux_validite END AS rate
    FROM quality_runs),
calendar AS (SELECT unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY))::DATE AS jour FROM runs),
days AS (
    SELECT jour, count(id) AS nb_runs, count(*) FILTER (rate < 0.1::DOUBLE) AS nb_failed,
        last(rate ORDER BY date_run, id) AS taux_validite
    FROM calendar LEFT JOIN runs USING (jour) GROUP BY jour)
SELECT *, nb_runs = 0 AS missed, nb_runs > 1 AS retried,
    median(taux_validite) OVER (ORDER BY jour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS taux_habituel,
    coalesce(taux_validite < taux_habituel / 2, false) AS sudden_drop
FROM days
"""
