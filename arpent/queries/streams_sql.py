"""DuckDB SQL batch queries that reproduce the final results of the queries in ``streams``."""

from arpent.queries.common_sql import (
    ACCEPTED_UPDATES,
    HAS_AREA,
    IS_VALID_SALE,
    MEASURES,
    PARSED,
    PRICED_SALES,
    SALE_COLUMNS_SQL,
    count_where,
    kept,
    rounded,
    with_change,
)

_IS_LATEST = """
    row_number() OVER (PARTITION BY code_postal, annee, mois ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1"""

STREAM_INGEST_DELIVERIES = f"""
SELECT file_id, count(*) AS nb_total, {count_where(IS_VALID_SALE)} AS nb_valides, 100 * nb_valides / nb_total AS taux_validite
FROM {PARSED} GROUP BY file_id
"""

STREAM_LATEST_EDITION_PRICES = f"""
SELECT snapshot_year, code_postal, fetched_at, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen
FROM {kept(PARSED)} GROUP BY snapshot_year, code_postal, fetched_at
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY snapshot_year)
"""

STREAM_MONTHLY_SUMMARY = f"""
SELECT code_postal, nom_commune, annee, mois, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen,
    min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max
FROM {PRICED_SALES} GROUP BY ALL
"""

STREAM_DEDUPLICATE_SALES = f"SELECT DISTINCT {SALE_COLUMNS_SQL} FROM stored_sales"

STREAM_LOAD_QUALITY_WINDOWS = f"""
SELECT created_at::DATE - back::INT AS window_start, count(*) AS nb_total,
    {count_where("valeur_fonciere <= 10000")} AS nb_prix_aberrant,
    {count_where(f"NOT {HAS_AREA}")} AS nb_surface_aberrante,
    {count_where("created_at::DATE - date_mutation > 90")} AS nb_late
FROM (SELECT *, unnest(range(7)) AS back FROM stored_sales) WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_OFF_MARKET_SALES = f"""
WITH compared AS (
    SELECT s.*, p.prix_m2_median AS prix_reference, surface_reelle_bati * p.prix_m2_median AS worth
    FROM {kept("stored_sales")} s JOIN district_prices p ON s.code_postal = p.code_postal
    WHERE p.prix_m2_median > 0 AND (p.annee < s.annee OR p.annee = s.annee AND p.mois < s.mois)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY p.annee DESC, p.mois DESC) = 1)
SELECT id, code_postal, prix_m2, prix_reference, CASE WHEN valeur_fonciere < worth THEN 'low' ELSE 'high' END AS side
FROM compared WHERE 2 * valeur_fonciere < worth OR valeur_fonciere > 2 * worth
"""

STREAM_UPSERT_PRICES = f"""
SELECT code_postal, annee, mois, {MEASURES}, update_id
FROM (FROM district_prices UNION ALL BY NAME FROM {ACCEPTED_UPDATES}) QUALIFY {_IS_LATEST}
"""

STREAM_VARIATION_ALERTS = f"""
WITH medians AS (
    SELECT code_postal, annee, mois, TRY_CAST({rounded("prix_m2_median")} AS DECIMAL(10, 2)) AS prix_courant
    FROM price_updates WHERE code_postal IS NOT NULL AND annee IS NOT NULL AND mois IS NOT NULL QUALIFY {_IS_LATEST}),
paired AS (
    SELECT *, lag(prix_courant) OVER (PARTITION BY code_postal, annee ORDER BY mois) AS prix_precedent FROM medians)
SELECT * FROM {with_change("FROM paired")} WHERE abs(variation_pct) > 2
"""
