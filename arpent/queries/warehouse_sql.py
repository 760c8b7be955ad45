"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from arpent.queries.common_sql import (
    ACCEPTED_UPDATES,
    MEASURES,
    PRICE_M2,
    PRICED_SALES,
    ROUNDED_MEASURES,
    SALE_COLUMNS_SQL,
    count_where,
    flats,
    kept,
    rounded,
    with_change,
    nan_to_null,
)
from arpent.queries.prices_sql import MONTHLY_EVOLUTION, REPORT_LINE, SUMMARY_MEASURES
from arpent.queries.trends_sql import ALERT_MESSAGE

LOAD_CLEANED_SALES = f"""
WITH editions AS (
    FROM mutations WHERE snapshot_year NOT IN (SELECT snapshot_year FROM mutations_reissued)
    UNION ALL FROM mutations_reissued),
converted AS (
    SELECT * REPLACE (
        {rounded("valeur_fonciere")} AS valeur_fonciere, {rounded("surface_reelle_bati")} AS surface_reelle_bati)
    FROM {kept("editions")})
SELECT snapshot_year, {SALE_COLUMNS_SQL} FROM converted
WHERE coalesce(length(nom_commune), 0) <= 100 AND valeur_fonciere < 10000000000000
"""

LOAD_DISTRICT_PRICES = f"""
WITH fresh AS (
    SELECT code_postal, arrondissement, annee, mois, {ROUNDED_MEASURES}
    FROM {kept("mutations")} WHERE annee IS NOT NULL GROUP BY ALL)
SELECT fresh.* REPLACE (coalesce(old.arrondissement, fresh.arrondissement) AS arrondissement),
    CASE WHEN old.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh LEFT JOIN district_prices old USING (code_postal, annee, mois)
UNION ALL
SELECT code_postal, arrondissement, annee, mois, {MEASURES}, 'untouched'
FROM district_prices ANTI JOIN fresh USING (code_postal, annee, mois)
"""

UPSERT_PRICE_UPDATES = f"""
SELECT code_postal, annee, mois, {MEASURES}, coalesce(sent_at, updated_at) AS updated_at,
    first_value(arrondissement) OVER (PARTITION BY code_postal, annee, mois ORDER BY sent_at NULLS FIRST, update_id)
        AS arrondissement
FROM (FROM district_prices UNION ALL BY NAME FROM {ACCEPTED_UPDATES})
QUALIFY row_number() OVER (PARTITION BY code_postal, annee, mois ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
"""

_CONSTRAINT_VIOLATIONS = [
    *(
        ("not_null", name, count_where(f"{name} IS NULL"))
        for name in ("code_postal", "arrondissement", "annee", "mois")
    ),
    ("length", "code_postal", count_where("length(code_postal) > 10")),
    *(
        (
            "precision",
            name,
            count_where(
                f"NOT isnan({name}) AND (abs({name}) > 1e9 OR abs({rounded(name)}) >= 1e8)"
            ),
        )
        for name in (
            "prix_m2_moyen",
            "prix_m2_median",
            "prix_m2_min",
            "prix_m2_max",
            "surface_moyenne",
        )
    ),
]
CHECK_PRICE_CONSTRAINTS = """
SELECT 'unique' AS rule, 'code_postal,annee,mois' AS column_name,
    count(*) - count(DISTINCT (code_postal, annee, mois)) AS nb_violations
FROM price_updates WHERE code_postal IS NOT NULL AND annee IS NOT NULL AND mois IS NOT NULL
""" + "\n".join(
    f"UNION ALL SELECT '{rule}', '{name}', {count} FROM price_updates"
    for rule, name, count in _CONSTRAINT_VIOLATIONS
)

CONFORM_TO_SCHEMA = f"""
SELECT code_postal, arrondissement, annee, mois, {MEASURES}, sent_at AS updated_at FROM {ACCEPTED_UPDATES}
"""

DISTRICT_RANKING_REPORT = f"""
SELECT row_number() OVER (ORDER BY prix_m2_median DESC NULLS FIRST, code_postal, mois) AS rang, code_postal, mois,
    prix_m2_median, prix_m2_moyen, nb_transactions, surface_moyenne, {REPORT_LINE} AS ligne
FROM district_prices WHERE annee = 2023 QUALIFY rang <= 20
"""

APPEND_TRENDS_AND_ALERT = f"""
WITH paired AS (
    SELECT arrondissement, annee, mois, prix_m2_median AS prix_courant,
        lag(prix_m2_median) OVER (PARTITION BY arrondissement ORDER BY mois, code_postal) AS prix_precedent
    FROM district_prices WHERE annee = 2023)
SELECT arrondissement, annee, mois, prix_courant, prix_precedent, variation_pct, id IS NULL AS appended,
    {ALERT_MESSAGE} AS message
FROM (FROM trend_history UNION ALL BY NAME FROM {with_change("FROM paired")}) WHERE abs(variation_pct) > 2
"""

COMPACT_TREND_HISTORY = """
SELECT *, count(*) OVER w AS nb_copies,
    count(DISTINCT (prix_courant, prix_precedent, variation_pct)) OVER w AS nb_versions
FROM trend_history WINDOW w AS (PARTITION BY arrondissement, annee, mois)
QUALIFY row_number() OVER (w ORDER BY created_at DESC NULLS LAST, id DESC) = 1
"""

REFRESH_MONTHLY_SUMMARY = MONTHLY_EVOLUTION

REFRESH_SUMMARY_INCREMENTALLY = f"""
SELECT code_postal, nom_commune, annee, mois, {count_where("created_at >= '2024-01-01'")} AS nb_new, {SUMMARY_MEASURES}
FROM {PRICED_SALES} GROUP BY ALL HAVING nb_new > 0
"""

RECONCILE_DISTRICT_PRICES = f"""
SELECT code_postal, annee, mois, nb_sales, median_sales, nb_transactions AS nb_stored, prix_m2_median AS median_stored,
    CASE WHEN id IS NULL THEN 'missing' WHEN nb_sales IS NULL THEN 'orphan'
         WHEN nb_sales = nb_stored AND median_sales = median_stored THEN 'equal' ELSE 'differs' END AS status
FROM (SELECT code_postal, annee, mois, count(*) AS nb_sales, {rounded("median(prix_m2)")} AS median_sales
      FROM {kept("stored_sales")} WHERE annee IS NOT NULL GROUP BY ALL)
FULL JOIN district_prices USING (code_postal, annee, mois)
"""

PRICE_REVISION_HISTORY = f"""
WITH sent AS (
    SELECT DISTINCT code_postal, annee, mois, sent_at, update_id, {nan_to_null("prix_m2_median")} AS prix_m2_median
    FROM price_updates WHERE code_postal IS NOT NULL AND annee IS NOT NULL AND mois IS NOT NULL),
starts AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY code_postal, annee, mois) AS total
    FROM sent WINDOW w AS (PARTITION BY code_postal, annee, mois ORDER BY sent_at, update_id)
    QUALIFY place = 1 OR prix_m2_median IS DISTINCT FROM lag(prix_m2_median) OVER w)
SELECT code_postal, annee, mois, row_number() OVER v AS version, prix_m2_median, sent_at AS valid_from,
    lead(sent_at) OVER v AS valid_to, coalesce(lead(place) OVER v, total + 1) - place AS nb_updates
FROM starts WINDOW v AS (PARTITION BY code_postal, annee, mois ORDER BY place)
"""

PRICE_KNOWN_AT_LOAD = f"""
WITH sent AS (
    FROM price_updates WHERE prix_m2_median > 0 AND isfinite(prix_m2_median)
    QUALIFY row_number() OVER (PARTITION BY code_postal, sent_at ORDER BY update_id DESC) = 1)
SELECT s.id, s.code_postal, update_id, prix_m2_median,
    CASE WHEN valeur_fonciere > 0 AND surface_reelle_bati > 0 THEN {PRICE_M2} / prix_m2_median END AS ratio
FROM stored_sales s ASOF LEFT JOIN sent ON s.code_postal = sent.code_postal AND s.created_at >= sent.sent_at
"""

PUBLISH_PRICES_TO_DATABASE = f"""
WITH editions AS (SELECT *, 1 AS edition FROM mutations UNION ALL SELECT *, 2 FROM mutations_reissued)
SELECT code_postal, annee, mois, count(*) AS nb_transactions, {rounded("median(prix_m2)")} AS prix_m2_median
FROM {flats("editions")} WHERE annee = snapshot_year AND length(code_postal) <= 10
GROUP BY code_postal, annee, mois, edition
QUALIFY edition = max(edition) OVER (PARTITION BY code_postal, annee, mois)
"""

READ_ALERTS_FROM_DATABASE = """
SELECT id, arrondissement, annee, mois, variation_pct, created_at FROM trend_history WHERE abs(variation_pct) > 2
"""

COMPACT_SALES_FILES = "SELECT *, year(date_mutation) AS annee FROM stored_sales"
