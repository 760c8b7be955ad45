"""DuckDB reference SQL for the queries in ``cleaning``."""

from arpent.queries.common_sql import (
    HAS_AREA,
    HAS_PRICE,
    IS_DISTRICT,
    PADDED_CODE,
    SALE_COLUMNS_SQL,
    kept,
)

_RAW_SELECT = f"SELECT id_mutation, snapshot_year, {SALE_COLUMNS_SQL} FROM mutations"
_CLEANED_COLUMNS = (
    f"id_mutation, snapshot_year, {SALE_COLUMNS_SQL}, arrondissement, prix_m2"
)

CLEAN_PARIS_SALES = f"SELECT {_CLEANED_COLUMNS} FROM {kept('mutations')}"

NORMALIZE_POSTAL_CODES = f"""
SELECT *, CASE WHEN regexp_full_match(code_postal, '[0-9]{{1,9}}') THEN code_postal::INT END AS cp_int,
    CASE WHEN {IS_DISTRICT} THEN cp_int - 75000 END AS arrondissement
FROM (SELECT code_postal AS code_brut, {PADDED_CODE} AS code_postal, count(*) AS nb_lignes FROM mutations GROUP BY ALL)
"""

UNION_BATCHES = f"""
SELECT {_CLEANED_COLUMNS}, 'first' AS edition FROM {kept("mutations")}
UNION ALL SELECT {_CLEANED_COLUMNS}, 'reissued' FROM {kept("mutations_reissued")}
"""

FILTER_CATEGORY = (
    f"{_RAW_SELECT} WHERE type_local = 'Appartement' AND nature_mutation = 'Vente'"
)
FILTER_POSTAL_PREFIX = f"{_RAW_SELECT} WHERE {PADDED_CODE} LIKE '75%'"
FILTER_POSTAL_RANGE = f"{_RAW_SELECT} WHERE {IS_DISTRICT}"
FILTER_SURFACE_RANGE = f"{_RAW_SELECT} WHERE {HAS_AREA}"
FILTER_MIN_PRICE = f"{_RAW_SELECT} WHERE {HAS_PRICE}"
FILTER_POSITIVE_MEASURES = (
    "SELECT * FROM stored_sales WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0"
)
