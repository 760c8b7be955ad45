"""DuckDB reference SQL for the queries in ``ingest``."""

from arpent.queries.common_sql import (
    HEADERS,
    LATEST_PARSED,
    PADDED_CODE,
    PARSED,
    SALE_COLUMNS_SQL,
    SALE_TYPES,
    csv_fields,
    parsed,
    with_department,
)

READ_SNAPSHOT_FILES = f"SELECT file_name, {SALE_COLUMNS_SQL} FROM {PARSED}"

_ALL_COLUMNS = parsed(
    **SALE_TYPES,
    id_mutation="BIGINT",
    adresse_numero="INT",
    adresse_nom_voie="VARCHAR",
    id_parcelle="VARCHAR",
    lot_numero="VARCHAR",
    surface_terrain="DOUBLE",
    longitude="DOUBLE",
    latitude="DOUBLE",
)
CSV_SCAN = f"SELECT * EXCLUDE (file_id) FROM {_ALL_COLUMNS}"

CSV_SKIP_BAD_LINES = f"""
SELECT file_name, nb_lines, coalesce(n, 0) AS nb_rows, nb_lines - nb_rows AS nb_skipped
FROM (SELECT file_name, count(line_id) AS nb_lines FROM csv_files LEFT JOIN csv_lines USING (file_id) GROUP BY ALL)
LEFT JOIN (SELECT file_name, count(*) AS n FROM {PARSED} GROUP BY ALL) USING (file_name)
"""

QUARANTINE_MALFORMED_LINES = f"""
WITH checked AS (
    SELECT *, len({csv_fields("line_text")}) AS found, len(names) AS expected,
        CASE WHEN names IS NULL THEN 'no_file'
             WHEN trim(line_text, ' ') = '' THEN 'blank'
             WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'open_quote'
             WHEN found > expected THEN 'too_many'
             WHEN found < expected THEN 'too_few' END AS reason
    FROM csv_lines LEFT JOIN {HEADERS} USING (file_id))
SELECT line_id, file_id, reason, CASE WHEN reason LIKE 'too%' THEN found END AS nb_fields,
    CASE WHEN reason LIKE 'too%' THEN expected END AS nb_expected, line_text
FROM checked WHERE reason IS NOT NULL
"""

AUDIT_FILE_HEADERS = f"""
SELECT file_id, file_name, array_to_string(names, ',') AS normalized_header,
    coalesce(array_to_string(list_filter(
        ['code_postal', 'nature_mutation', 'surface_reelle_bati', 'type_local', 'valeur_fonciere'],
        lambda needed: NOT list_contains(names, needed)), ','), '') AS missing_columns,
    (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id) AS nb_lines
FROM {HEADERS} f
"""

LAND_SNAPSHOTS_IN_LAKE = f"""
SELECT snapshot_year AS annee, dept, count(*) AS nb_lignes, count(valeur_fonciere) AS nb_prix,
    min(date_mutation) AS date_min, max(date_mutation) AS date_max
FROM {with_department(LATEST_PARSED)} GROUP BY ALL
"""

OVERWRITE_LAKE_PARTITIONS = f"""
SELECT snapshot_year AS annee, dept, edition, count(*) AS nb_lignes, count(DISTINCT id_mutation) AS nb_mutations,
    max(valeur_fonciere) FILTER (isfinite(valeur_fonciere)) AS prix_max
FROM (SELECT *, 'first' AS edition FROM {with_department("mutations")}
      UNION ALL SELECT *, 'reissued' FROM {with_department("mutations_reissued")})
GROUP BY snapshot_year, dept, edition
QUALIFY edition = max(edition) OVER (PARTITION BY snapshot_year, dept)
"""

READ_LAKE_PARTITION = f"""
SELECT snapshot_year AS annee, '75' AS dept, id_mutation, {SALE_COLUMNS_SQL}
FROM mutations WHERE snapshot_year = 2023 AND {PADDED_CODE} LIKE '75%'
"""

DIFF_SNAPSHOT_EDITIONS = """
WITH earlier AS (FROM mutations WHERE snapshot_year IN (SELECT snapshot_year FROM mutations_reissued)),
differing AS (
    (FROM earlier EXCEPT ALL FROM mutations_reissued) UNION ALL (FROM mutations_reissued EXCEPT ALL FROM earlier)),
sales AS (
    SELECT snapshot_year, id_mutation, count(*) FILTER (old) AS nb_before, count(*) FILTER (NOT old) AS nb_after,
        max(valeur_fonciere) FILTER (old AND isfinite(valeur_fonciere)) AS prix_before,
        max(valeur_fonciere) FILTER (NOT old AND isfinite(valeur_fonciere)) AS prix_after
    FROM (SELECT *, true AS old FROM earlier UNION ALL SELECT *, false FROM mutations_reissued) GROUP BY ALL)
SELECT *, CASE WHEN nb_before = 0 THEN 'added' WHEN nb_after = 0 THEN 'removed' ELSE 'changed' END AS status
FROM sales SEMI JOIN differing USING (snapshot_year, id_mutation)
"""


def _join_latest_values(columns: str, condition: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in ["date_mutation", "id_mutation", *columns.split(", ")]
    )
    return f"""LEFT JOIN (
        SELECT id_parcelle, {columns} FROM lake WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY id_parcelle ORDER BY {order_by}) = 1) USING (id_parcelle)"""


BUILD_PARCEL_REGISTER = f"""
WITH latest AS (SELECT snapshot_year, max(fetched_at) AS fetched_at FROM csv_files GROUP BY ALL),
lake AS (FROM {_ALL_COLUMNS} SEMI JOIN latest USING (snapshot_year, fetched_at) WHERE id_parcelle NOT NULL)
SELECT * RENAME (id_mutation AS last_mutation)
FROM (SELECT id_parcelle, count(*) AS nb_lignes, count(DISTINCT id_mutation) AS nb_mutations,
          count(DISTINCT lot_numero) AS nb_lots
      FROM lake GROUP BY ALL)
{_join_latest_values("date_mutation, id_mutation, valeur_fonciere", "true")}
{_join_latest_values("adresse_nom_voie, adresse_numero", "adresse_nom_voie NOT NULL")}
{_join_latest_values("longitude, latitude", "longitude NOT NULL AND latitude NOT NULL")}
{_join_latest_values("surface_terrain", "surface_terrain NOT NULL")}
"""
