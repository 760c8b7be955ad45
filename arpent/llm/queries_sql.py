"""Brute-force DuckDB SQL reference implementations of the deduplication queries in ``queries``."""


def _connected_components_sql(nodes_table: str) -> str:
    """Build the ``component`` CTE, mapping each node to the smallest ``id`` reachable via the symmetric ``links``."""
    return f"""
reach(id, other) AS (SELECT id, id FROM {nodes_table} UNION SELECT id, b FROM reach JOIN links ON other = a),
component AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""


TEXT_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 4, 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM split),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
{_connected_components_sql("sets")}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM sets JOIN component USING (id)
"""

VECTOR_DUPLICATES = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.95),
{_connected_components_sql("vectors")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM component
"""
