"""DuckDB SQL equivalents of the queries in ``prices``."""

from arpent.queries.common_sql import (
    IS_VALID_SALE,
    PRICE_M2,
    PRICED_SALES,
    ROUNDED_MEASURES,
    flats,
    kept,
    rounded,
)

_VALID_SALES = kept("mutations")
_FLATS = flats("mutations")
_COUNT_MEAN_MEDIAN = "count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen, median(prix_m2) AS prix_m2_median"
_MEASURES = f"""{_COUNT_MEAN_MEDIAN}, min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max,
    avg(surface_reelle_bati) AS surface_moyenne"""

REPORT_LINE = """printf('%s | %15.0f | %15.0f | %7d | %8.1f m²',
    rpad(code_postal, greatest(length(code_postal), 10)::INT, ' '), round_even(prix_m2_median::DOUBLE, 0),
    round_even(prix_m2_moyen::DOUBLE, 0), nb_transactions, round_even((surface_moyenne * 10)::DOUBLE, 0) / 10)"""
SUMMARY_MEASURES = f"""
    count(*) AS nb_transactions, {rounded("avg(prix_m2)", 0)} AS prix_moyen_m2, median(prix_m2) AS prix_median_m2"""

TOP_DISTRICTS = f"""
SELECT row_number() OVER (ORDER BY prix_m2_median DESC, code_postal) AS rang, code_postal, prix_m2_median,
    prix_m2_moyen, surface_moyenne, nb_transactions, {REPORT_LINE} AS ligne
FROM (SELECT code_postal, {ROUNDED_MEASURES} FROM {_VALID_SALES} WHERE snapshot_year = 2023 GROUP BY ALL)
"""

DISTRICT_PRICE_STATS = f"""
SELECT snapshot_year AS annee, arrondissement, code_postal, {_MEASURES} FROM {_VALID_SALES} GROUP BY ALL
"""

DISTRICT_MONTHLY_STATS = f"""
SELECT annee, mois, arrondissement, code_postal, {_MEASURES} FROM {_VALID_SALES} WHERE annee IS NOT NULL GROUP BY ALL
"""

GLOBAL_PRICE_STATS = f"""
SELECT snapshot_year, count(*) AS raw_count, count(price) AS total_transactions,
    median(price) AS prix_median_global, avg(price) AS prix_moyen_global
FROM (SELECT snapshot_year, CASE WHEN {IS_VALID_SALE} THEN {PRICE_M2} END AS price FROM mutations) GROUP BY ALL
"""

MONTHLY_EVOLUTION = f"SELECT code_postal, nom_commune, annee, mois, {SUMMARY_MEASURES} FROM {PRICED_SALES} GROUP BY ALL"

CITY_DISTRICT_STATS = f"""
WITH districts AS (
    SELECT city_base, unnest(generate_series(1, size)) AS arrondissement
    FROM (VALUES (75000, 20), (69000, 9), (13000, 16)) cities(city_base, size)),
sales AS (
    SELECT *, median(prix_m2) OVER (PARTITION BY city_base, snapshot_year) AS city_median
    FROM {_FLATS} JOIN districts ON code_postal = (city_base + arrondissement)::VARCHAR)
SELECT city_base, arrondissement, snapshot_year, {_COUNT_MEAN_MEDIAN},
    median(prix_m2) / any_value(city_median) AS ratio_to_city
FROM sales GROUP BY ALL
"""

POSTAL_PRICE_PERCENTILES = f"""
SELECT code_postal, snapshot_year, count(*) AS nb_transactions,
    {", ".join(f"quantile_cont(prix_m2, 0.{percentile}) AS p{percentile}" for percentile in (10, 25, 50, 75, 90))}
FROM {_FLATS} GROUP BY ALL
"""

NATIONAL_PRICE_ROLLUP = f"""
SELECT snapshot_year,
    CASE grouping(dept, code_postal) WHEN 0 THEN 'postal' WHEN 1 THEN 'dept' ELSE 'national' END AS niveau,
    dept, code_postal, {_COUNT_MEAN_MEDIAN}
FROM {_FLATS} GROUP BY snapshot_year, ROLLUP (dept, code_postal)
"""

PRICE_BY_ROOM_COUNT = f"""
SELECT *, 100 * nb_transactions / sum(nb_transactions) OVER (PARTITION BY snapshot_year, arrondissement) AS share_pct
FROM (
    SELECT snapshot_year, arrondissement,
        CASE WHEN nombre_pieces_principales BETWEEN 1 AND 4 THEN nombre_pieces_principales::VARCHAR
             WHEN nombre_pieces_principales > 4 THEN '5+' ELSE 'inconnu' END AS pieces,
        count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median, avg(surface_reelle_bati) AS surface_moyenne
    FROM {_VALID_SALES} GROUP BY ALL)
"""

PRICE_BAND_DISTRIBUTION = f"""
SELECT *, 100 * sum(nb_transactions) OVER (w ORDER BY band_from) / sum(nb_transactions) OVER w AS cumulative_pct
FROM (
    SELECT snapshot_year, arrondissement, least(floor(prix_m2 / 1000) * 1000, 30000)::INT AS band_from,
        count(*) AS nb_transactions
    FROM {_VALID_SALES} GROUP BY ALL)
WINDOW w AS (PARTITION BY snapshot_year, arrondissement)
"""

TOP_POSTAL_CODES_PER_DEPARTMENT = f"""
SELECT *, row_number() OVER (PARTITION BY snapshot_year, dept ORDER BY prix_m2_median DESC, code_postal) AS rang
FROM (
    SELECT snapshot_year, dept, code_postal, count(*) AS nb_transactions,
        {rounded("median(prix_m2)")}::DOUBLE AS prix_m2_median
    FROM {_FLATS} WHERE dept IS NOT NULL GROUP BY ALL)
QUALIFY rang <= 20
"""
