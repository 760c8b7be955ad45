"""DuckDB SQL equivalents of the queries in ``sketches`` that return exact results."""

from arpent.queries.common_sql import with_department

APPROX_BUSIEST_STREETS = f"""
SELECT code_postal, adresse_nom_voie, count(*) AS nb_lignes FROM {with_department("mutations")}
WHERE code_postal IS NOT NULL AND adresse_nom_voie IS NOT NULL GROUP BY code_postal, adresse_nom_voie
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
