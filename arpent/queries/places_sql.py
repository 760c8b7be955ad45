"""DuckDB reference SQL for the queries in ``places``."""

from arpent.queries.common_sql import PADDED_CODE, flats

_IS_LOCATED = """isfinite(longitude) AND isfinite(latitude)
    AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (longitude != 0 OR latitude != 0)"""

GRIDDED_FLATS = f"""(
    SELECT *, floor(longitude * 200)::INT AS cell_x, floor(latitude * 200)::INT AS cell_y
    FROM {flats("mutations")} WHERE {_IS_LOCATED})"""

PRICE_GRID_MAP = f"""
SELECT snapshot_year, cell_x, cell_y, count(*) AS nb_transactions, count(DISTINCT id_parcelle) AS nb_parcelles,
    median(prix_m2) AS prix_m2_median
FROM {GRIDDED_FLATS} GROUP BY ALL
"""

NEAREST_SOLD_BUILDINGS = f"""
WITH buildings AS (
    SELECT id_parcelle, radians(longitude) AS x, radians(latitude) AS y FROM mutations
    WHERE type_local = 'Appartement' AND id_parcelle IS NOT NULL AND {_IS_LOCATED}
    GROUP BY id_parcelle, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY id_parcelle ORDER BY count(*) DESC, longitude, latitude) = 1),
pairs AS (
    SELECT a.id_parcelle, b.id_parcelle AS neighbour, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)))) AS distance_m
    FROM buildings a JOIN buildings b ON b.y BETWEEN a.y - 0.0001 AND a.y + 0.0001)
SELECT *, row_number() OVER (PARTITION BY id_parcelle ORDER BY round(distance_m, 3), neighbour) AS rang
FROM pairs WHERE distance_m <= 500 AND neighbour != id_parcelle QUALIFY rang <= 5
"""

REPAIR_POSTAL_CODES = f"""
WITH lines AS (
    SELECT left(id_parcelle, 5) AS code_commune, code_postal AS code_brut, {PADDED_CODE} AS padded,
        coalesce(regexp_full_match(padded, '[0-9]{{5}}') AND padded != '00000', false) AS sound
    FROM mutations WHERE id_parcelle IS NOT NULL),
proposals AS (
    SELECT code_commune, padded AS code_propose, count(*) AS nb_support FROM lines WHERE sound
    GROUP BY code_commune, padded
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY count(*) DESC, padded) = 1)
SELECT * REPLACE (coalesce(nb_support, 0) AS nb_support)
FROM (SELECT code_commune, code_brut, count(*) AS nb_lignes FROM lines WHERE NOT sound GROUP BY ALL)
LEFT JOIN proposals USING (code_commune)
"""

UNIFY_TOWN_SPELLINGS = """
SELECT *, first_value(nom_commune) OVER (w ORDER BY nb_lignes DESC, nom_commune) AS nom_canonique,
    count(*) OVER w AS nb_variantes
FROM (
    SELECT code_postal, nom_commune, count(*) AS nb_lignes FROM stored_sales
    WHERE code_postal IS NOT NULL AND nom_commune IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY code_postal, trim(lower(nfc_normalize(nom_commune)), ' '))
"""
