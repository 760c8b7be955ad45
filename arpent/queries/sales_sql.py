"""DuckDB SQL equivalents of the queries in ``sales``."""

from arpent.queries.common_sql import DATED_SALES, SINGLE_FLAT_ROWS, flats, kept

COLLAPSE_MULTI_ROW_SALES = """
WITH lines AS (
    SELECT DISTINCT *, CASE WHEN isfinite(valeur_fonciere) THEN valeur_fonciere END AS price,
        type_local IN ('Appartement', 'Maison') AS dwelling
    FROM mutations),
sales AS (
    SELECT id_mutation, count(*) AS nb_lignes, count(DISTINCT id_parcelle) AS nb_parcelles,
        min(date_mutation) AS date_mutation, max(price) AS valeur_fonciere,
        count(DISTINCT price) > 1 AS prix_discordant, count(*) FILTER (dwelling) AS nb_logements,
        sum(surface_reelle_bati) FILTER (dwelling AND surface_reelle_bati > 0 AND isfinite(surface_reelle_bati))
            AS surface_logements
    FROM lines GROUP BY id_mutation)
SELECT *, CASE WHEN valeur_fonciere > 0 THEN valeur_fonciere / surface_logements END AS prix_m2 FROM sales
"""

BLOCK_SALE_BIAS = f"""
SELECT * REPLACE (coalesce(nb_single, 0) AS nb_single)
FROM (
    SELECT snapshot_year, arrondissement, count(*) AS nb_all, avg(prix_m2) AS mean_all, median(prix_m2) AS median_all
    FROM {kept("mutations")} GROUP BY ALL)
LEFT JOIN (
    SELECT snapshot_year, arrondissement, count(*) AS nb_single, avg(prix_m2) AS mean_single,
        median(prix_m2) AS median_single
    FROM {kept(SINGLE_FLAT_ROWS)} GROUP BY ALL) USING (snapshot_year, arrondissement)
"""

REPEAT_SALE_PAIRS = f"""
SELECT id_mutation, lag(id_mutation) OVER w AS previous_mutation, id_parcelle, lot_numero, date_mutation,
    date_mutation - lag(date_mutation) OVER w AS days_held, valeur_fonciere / lag(valeur_fonciere) OVER w AS price_ratio
FROM {flats(SINGLE_FLAT_ROWS)}
WHERE id_parcelle IS NOT NULL AND lot_numero IS NOT NULL AND date_mutation IS NOT NULL
WINDOW w AS (PARTITION BY id_parcelle, lot_numero ORDER BY date_mutation, id_mutation)
QUALIFY previous_mutation IS NOT NULL
"""

STREET_COMPARABLES = f"""
WITH sales AS (
    FROM {flats(SINGLE_FLAT_ROWS)}
    WHERE date_mutation IS NOT NULL AND code_postal IS NOT NULL AND adresse_nom_voie IS NOT NULL)
SELECT a.id_mutation, a.valeur_fonciere, count(b.id_mutation) AS nb_comparables,
    sum(b.valeur_fonciere) / sum(b.surface_reelle_bati) AS prix_m2_comparables,
    prix_m2_comparables * a.surface_reelle_bati AS prix_estime
FROM sales a LEFT JOIN sales b ON a.code_postal = b.code_postal AND a.adresse_nom_voie = b.adresse_nom_voie
    AND b.date_mutation BETWEEN a.date_mutation - 365 AND a.date_mutation - 1
GROUP BY a.id_mutation, a.valeur_fonciere, a.surface_reelle_bati
"""

LOCAL_PRICE_OUTLIERS = f"""
WITH fenced AS (
    SELECT id, code_postal, type_local, annee, prix_m2,
        quantile_cont(prix_m2, 0.25) OVER w AS q1, quantile_cont(prix_m2, 0.75) OVER w AS q3
    FROM {DATED_SALES} WINDOW w AS (PARTITION BY code_postal, type_local, annee) QUALIFY count(*) OVER w >= 10)
SELECT *, CASE WHEN prix_m2 < q1 THEN 'low' ELSE 'high' END AS side
FROM fenced WHERE greatest(q1 - prix_m2, prix_m2 - q3) > 1.5 * (q3 - q1) + 0.01
"""

SALE_PRICE_POSITION = f"""
SELECT id, prix_m2, count(*) OVER w AS nb_marche, 100 * cume_dist() OVER (w ORDER BY prix_m2) AS position_pct,
    prix_m2 / median(prix_m2) OVER w AS ratio_to_median
FROM {DATED_SALES} WINDOW w AS (PARTITION BY code_postal, type_local, annee)
"""
