"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.skew import join_lookup
from arpent.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each iteration contracts neighbouring nodes and keeps only the edges between the contracted nodes. The
    graph shrinks by a constant factor in expectation, even for a long chain, so the number of iterations
    is logarithmic and the data never grows. Nodes without an edge to another node are omitted.
    """
    edges = _deduplicate_edges(edges)
    labels = edges.selectExpr("a AS node", "b AS component").filter("false")
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        contraction = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )
        contractions.append(contraction)
    # Compose the contractions in reverse order so that only the final join is as large as the graph.
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node within two hops that has the lowest seeded hash."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        min_hash_label = F.expr(
            f"min_by(component, struct(xxhash64({seed}, component), component)) AS component"
        )
        return candidates.groupBy("node").agg(min_hash_label)

    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, component)"
    )
    return select_min_hash_label(
        _relabel(neighbours, "component", select_min_hash_label(neighbours))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
