"""DuckDB SQL equivalents of the queries in ``runs``."""

from arpent.queries.common_sql import (
    IS_VALID_SALE,
    LATEST_PARSED,
    PARSED,
    ROUNDED_MEASURES,
    count_where,
    kept,
    with_department,
    quality_counts,
    rounded,
    with_change,
)


def _quality_gate_ctes(relation: str) -> str:
    """Build the ``edition``, ``quality`` and ``sales`` CTEs. ``sales`` holds valid rows, or none if the gate fails."""
    return f"""
        edition AS (FROM {relation} WHERE snapshot_year = 2023),
        quality AS (
            SELECT count(*) AS nb_total, {count_where(IS_VALID_SALE)} AS nb_valides,
                nb_valides > 0 AND 1000 * nb_valides >= nb_total AS passed
            FROM edition),
        sales AS (FROM {kept("edition")} WHERE (SELECT passed FROM quality))"""


def _monthly_medians(relation: str) -> str:
    return f"""(
        SELECT code_postal, annee, mois, count(*) AS n, {rounded("median(prix_m2)")} AS median
        FROM {kept(relation)} WHERE snapshot_year = 2023 AND annee IS NOT NULL GROUP BY ALL)"""


DAILY_MARKET_RUN = f"""
WITH {_quality_gate_ctes(LATEST_PARSED)}
SELECT row_number() OVER (ORDER BY prix_m2_median DESC, code_postal) AS rang, *, 2023 AS annee, 1 AS mois,
    (SELECT nb_total FROM quality) AS nb_total, (SELECT nb_valides FROM quality) AS nb_valides
FROM (SELECT code_postal, arrondissement, {ROUNDED_MEASURES} FROM sales GROUP BY ALL)
"""

MONTHLY_MARKET_RUN = f"""
WITH {_quality_gate_ctes(LATEST_PARSED)},
merged AS (
    SELECT code_postal, coalesce(arrondissement, TRY_CAST(code_postal AS INT) - 75000) AS arrondissement, annee, mois,
        coalesce(median, prix_m2_median) AS prix_courant
    FROM district_prices FULL JOIN {_monthly_medians("edition")} USING (code_postal, annee, mois)
    WHERE annee = 2023 AND (SELECT passed FROM quality)),
paired AS (
    SELECT *, lag(prix_courant) OVER (PARTITION BY arrondissement ORDER BY mois, code_postal) AS prix_precedent
    FROM merged)
SELECT *, coalesce(abs(variation_pct) > 2, false) AS alerte FROM {with_change("FROM paired")}
"""

RESUME_STOPPED_RUN = f"""
WITH {_quality_gate_ctes("mutations")},
prices AS (SELECT code_postal, annee, mois, count(*) AS n FROM sales WHERE annee IS NOT NULL GROUP BY ALL)
SELECT 'lake' AS table_name, count(*) AS nb_lignes, count(DISTINCT id_mutation) AS total FROM edition
UNION ALL SELECT 'quality', 1, nb_valides FROM quality
UNION ALL SELECT 'prices', count(*), coalesce(sum(n), 0)::BIGINT FROM prices
UNION ALL SELECT 'trends', count(*), count(*) - count(DISTINCT code_postal) FROM prices WHERE annee = 2023
"""

RERUN_ON_CORRECTED_SNAPSHOT = f"""
SELECT code_postal, annee, mois, a.n AS nb_before, a.median AS median_before,
    coalesce(b.n, a.n) AS nb_transactions, coalesce(b.median, a.median) AS prix_m2_median,
    CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'stale'
         WHEN a.n = b.n AND a.median = b.median THEN 'same' ELSE 'changed' END AS status
FROM {_monthly_medians("mutations")} a
FULL JOIN {_monthly_medians("mutations_reissued")} b USING (code_postal, annee, mois)
"""

QUALITY_GATE_DELIVERIES = f"""
WITH counts AS (
    SELECT snapshot_year, fetched_at, coalesce(COLUMNS('nb_.*'), 0)
    FROM (SELECT DISTINCT snapshot_year, fetched_at FROM csv_files)
    LEFT JOIN {quality_counts(with_department(PARSED), "snapshot_year, fetched_at")} USING (snapshot_year, fetched_at))
SELECT *, coalesce(100 * nb_valides / nullif(nb_total, 0), 0) AS taux_validite, taux_validite >= 0.1 AS passed
FROM counts
"""

BACKFILL_DELIVERIES = f"""
SELECT code_postal, snapshot_year AS annee, fetched_at, count(*) AS nb_transactions,
    {rounded("median(prix_m2)")} AS prix_m2_median
FROM {kept(PARSED)} SEMI JOIN (FROM ({QUALITY_GATE_DELIVERIES}) WHERE passed) USING (snapshot_year, fetched_at)
GROUP BY code_postal, snapshot_year, fetched_at
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY code_postal, snapshot_year)
"""
