"""DuckDB SQL equivalents of the queries in ``trends``."""

from arpent.queries.common_sql import (
    DATED_SALES,
    YEAR_AND_MONTH,
    count_where,
    department,
    kept,
    with_department,
    rounded,
    with_change,
)

_ROUNDED_MEDIAN = rounded("median(prix_m2)")
_CONSECUTIVE_MEDIANS = f"""
    SELECT *, lag(prix_courant) OVER w AS prix_precedent, t - lag(t) OVER w AS gap_months
    FROM (SELECT code_postal, annee, mois, t, {_ROUNDED_MEDIAN} AS prix_courant FROM {DATED_SALES} GROUP BY ALL)
    WINDOW w AS (PARTITION BY code_postal ORDER BY t)"""

ALERT_MESSAGE = "'Variation forte détectée: Arrondissement ' || arrondissement || ' -> ' || variation_pct || '%'"

PERIOD_VARIATION = f"""
WITH monthly AS (
    SELECT arrondissement, code_postal, annee, mois, count(*) AS nb_transactions, {_ROUNDED_MEDIAN} AS prix_courant
    FROM {kept("mutations")} WHERE annee = 2023 GROUP BY ALL),
paired AS (SELECT *, lag(prix_courant) OVER (PARTITION BY arrondissement ORDER BY mois) AS prix_precedent FROM monthly)
SELECT * FROM {with_change("FROM paired")}
"""

VARIATION_ALERTS = f"SELECT *, {ALERT_MESSAGE} AS message FROM ({PERIOD_VARIATION}) WHERE abs(variation_pct) > 2"

POSTAL_MONTHLY_ALERTS = f"""
SELECT * EXCLUDE (t), coalesce(abs(variation_pct) > 2, false) AS alerte FROM {with_change(_CONSECUTIVE_MEDIANS)}
"""

SUSTAINED_PRICE_MOVES = f"""
WITH moves AS (
    SELECT *, CASE WHEN gap_months > 1 THEN NULL WHEN prix_courant > prix_precedent THEN 'up'
                   WHEN prix_courant < prix_precedent THEN 'down' END AS direction
    FROM ({_CONSECUTIVE_MEDIANS})),
turns AS (
    SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY code_postal ORDER BY t) AS turned
    FROM moves),
runs AS (SELECT *, sum(turned::INT) OVER (PARTITION BY code_postal ORDER BY t) AS run FROM turns)
SELECT code_postal, min(make_date(annee, mois, 1)) AS first_month, max(make_date(annee, mois, 1)) AS last_month,
    direction, count(*) AS nb_moves, first(prix_precedent ORDER BY t) AS prix_debut,
    last(prix_courant ORDER BY t) AS prix_fin
FROM runs WHERE direction IS NOT NULL GROUP BY code_postal, run, direction HAVING count(*) >= 3
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH monthly AS (
    SELECT dept, annee, mois, count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median
    FROM {DATED_SALES} WHERE dept IS NOT NULL GROUP BY ALL)
SELECT a.*, 100 * a.prix_m2_median / b.prix_m2_median AS indice_prix,
    100 * a.nb_transactions / b.nb_transactions AS indice_volume
FROM monthly a LEFT JOIN monthly b ON a.dept = b.dept AND a.annee = b.annee + 1 AND a.mois = b.mois
"""

TRAILING_YEAR_MEDIAN = f"""
SELECT m.code_postal, m.annee, m.mois, m.nb_transactions, count(*) AS nb_12m,
    median(prix_m2) AS prix_m2_median_12m, avg(prix_m2) AS prix_m2_moyen_12m
FROM (SELECT code_postal, annee, mois, t, count(*) AS nb_transactions FROM {DATED_SALES} GROUP BY ALL) m
JOIN {DATED_SALES} s ON s.code_postal = m.code_postal AND s.t BETWEEN m.t - 11 AND m.t
GROUP BY ALL
"""

GAP_FILLED_PRICE_SERIES = f"""
WITH monthly AS (
    SELECT code_postal, t, count(*) AS n, median(prix_m2) AS prix_m2_median FROM {DATED_SALES} GROUP BY ALL),
calendar AS (SELECT code_postal, unnest(generate_series(min(t), max(t))) AS t FROM monthly GROUP BY code_postal)
SELECT c.code_postal, c.t // 12 AS annee, c.t % 12 + 1 AS mois,
    CASE WHEN c.t = m.t THEN n ELSE 0 END AS nb_transactions,
    prix_m2_median, c.t - m.t AS age_months
FROM calendar c ASOF JOIN monthly m ON c.code_postal = m.code_postal AND c.t >= m.t
"""

POSTAL_RANK_MOVES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY annee ORDER BY prix_m2_median DESC) AS rang
    FROM (SELECT code_postal, annee, {_ROUNDED_MEDIAN} AS prix_m2_median FROM {DATED_SALES} GROUP BY ALL))
SELECT a.*, b.rang AS rang_precedent, b.rang - a.rang AS gain
FROM ranked a LEFT JOIN ranked b ON a.code_postal = b.code_postal AND a.annee = b.annee + 1
"""

MIX_ADJUSTED_PRICE_INDEX = f"""
WITH homes AS (FROM {DATED_SALES} WHERE dept IS NOT NULL AND type_local IN ('Appartement', 'Maison')),
bases AS (
    SELECT code_postal, type_local, sum(valeur_fonciere)::DOUBLE AS weight, median(prix_m2) AS base
    FROM homes WHERE annee = 2019 GROUP BY ALL),
strata AS (
    SELECT dept, code_postal, type_local, annee, quarter(date_mutation) AS trimestre, median(prix_m2) AS price
    FROM homes GROUP BY ALL)
SELECT dept, annee, trimestre, count(*) AS nb_strates, 100 * sum(weight * price / base) / sum(weight) AS indice
FROM strata JOIN bases USING (code_postal, type_local) GROUP BY ALL
"""

SEASONAL_SALES_PROFILE = f"""
WITH counts AS (
    SELECT dept, mois, count(DISTINCT id_mutation) FILTER (month(date_mutation) = mois) AS nb_ventes
    FROM (SELECT *, unnest(range(1, 13)) AS mois FROM {with_department("mutations")})
    WHERE nature_mutation = 'Vente' AND date_mutation IS NOT NULL AND dept IS NOT NULL GROUP BY ALL)
SELECT *, 100 * nb_ventes / avg(nb_ventes) OVER (PARTITION BY dept) AS indice FROM counts
"""

LOAD_DELAY_PROFILE = f"""
SELECT {department("code_postal")} AS dept, {YEAR_AND_MONTH}, count(*) AS nb_lignes,
    {count_where("delay < 0")} AS nb_negative,
    {", ".join(f"count(*) FILTER (delay BETWEEN 0 AND {days}) AS nb_within_{days}" for days in (30, 90, 365))},
    median(delay) FILTER (delay >= 0) AS median_delay
FROM (SELECT *, created_at::DATE - date_mutation AS delay FROM stored_sales) WHERE delay IS NOT NULL GROUP BY ALL
"""

PRICE_CHANGE_SIGNIFICANCE = f"""
WITH sales AS {DATED_SALES},
compared AS (
    SELECT a.code_postal, a.t, a.annee, a.mois,
        count(DISTINCT a.id) AS nb_courant, count(DISTINCT b.id) AS nb_precedent,
        avg((sign(a.prix_m2 - b.prix_m2) + 1) / 2) AS part_hausse
    FROM sales a JOIN sales b ON a.code_postal = b.code_postal AND a.t = b.t + 1 GROUP BY ALL),
tied AS (
    SELECT code_postal, t + ahead AS t, prix_m2, count(*) AS k FROM sales, (VALUES (0), (1)) v(ahead) GROUP BY ALL),
spread AS (
    SELECT code_postal, t, nullif(sum(k) ** 3 - sum(k ** 3), 0) / (12 * sum(k) * (sum(k) - 1)) AS variance
    FROM tied GROUP BY ALL)
SELECT * EXCLUDE (t, variance), (part_hausse - 0.5) * sqrt(nb_courant * nb_precedent / variance) AS z,
    coalesce(abs(z) > 1.96, false) AS significatif
FROM compared JOIN spread USING (code_postal, t)
"""
