"""Near-duplicate vector detection using tiled int8 matrix products with rigorous error bounds.

A unit vector x is quantised to ``scale * code``, with ``error`` holding the norm of the residual. By the
Cauchy-Schwarz inequality, the cosine similarity of x and y differs from the dot product of their quantised forms
by at most ``error_x + error_y + error_x * error_y``.

1. Identical vectors are deduplicated, and the distinct vectors are quantised and grouped into blocks.
2. Each pair of blocks is a tile. A task takes two *panels* (groups of blocks) and processes all their tiles, so
   codes are shuffled once per panel. Pairs whose lower bound meets the threshold are linked immediately.
3. Only pairs whose bounds straddle the threshold are recomputed, and only their vectors are shuffled in full
   precision. Each task emits a link count and one edge per vector, never the individual pairs.

The result is exact, but the cost is quadratic in the number of distinct vectors. For larger inputs, optional
random-hyperplane locality-sensitive hashing (LSH) assigns each vector to a bucket (``cell``) in each of several
hash tables (``deal``), and only blocks in the same bucket are compared.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from arpent.llm.components import UnionFind, find_star_components
from arpent.llm.frames import fingerprint, pack_rows, unpack_rows
from arpent.operators.skew import join_lookup, materialize_lookup
from arpent.scratch import materialize

_MAX_CODE = 127
# Maximum elements per block, regardless of vector dimension, and per matrix product within a task.
_MAX_BLOCK_ELEMENTS = 1 << 22
_MAX_BATCH_ELEMENTS = 1 << 20
# Size of a full panel, and the per-vector overhead on top of its codes.
_PANEL_BYTES = 32 << 20
_BYTES_PER_VECTOR = 32
# Well above the float32 rounding error from scaling a dot product.
_ROUNDING_TOLERANCE = 1e-5
# Vectors are compared only if they share a dimension, hash table and bucket. A tile is a block pair in that group.
_BLOCKING_KEYS = ("length", "deal", "cell")
_TILE_KEYS = (*_BLOCKING_KEYS, "low", "high")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_miss: float = 0.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Link rows whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that id is the row's own). Only vectors of the same dimension are compared.
    A ``max_miss`` above 0 enables LSH, which scales almost linearly with the number of vectors; its value is the
    maximum probability of missing a link exactly at the threshold.

    Vectors that are null, empty, all zeros, or contain a null or non-finite value are never linked. Rows with a
    null id are not linked either, and are kept with a null component. Duplicate rows count as links of each other,
    and rows that share an id form a single graph node. ``block_rows`` limits task size without affecting the result.
    """
    if not (0 < threshold <= 1 and 0 <= max_miss < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and max_miss a chance below 1."
        )
    vector = F.col(vector_column).cast("array<double>")
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    rows = pack_rows(vectors, id=id_column, vector=vector)
    rows = rows.withColumn(
        "digest", F.when(F.expr(is_valid), fingerprint(F.col("vector")))
    )

    dedup_aggs = [
        F.min("id").alias("id"),
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
    ]
    distinct = rows.where("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    distinct = materialize(distinct.withColumn("key", F.monotonically_increasing_id()))
    routing = (
        _Routing.plan(distinct.count() / block_rows, threshold, max_miss)
        if max_miss
        else _Routing()
    )
    certain_links, candidates = _screen_tiles(
        _build_quantised_blocks(distinct, routing, block_rows), threshold
    )
    links = certain_links.unionByName(
        materialize(_verify_candidate_pairs(candidates, distinct, routing, threshold))
    )

    link_counts = distinct.join(
        links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
    )
    link_counts = link_counts.selectExpr(
        "digest", "id AS original", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    rows = join_lookup(
        rows, materialize_lookup(link_counts.where("n_links > 0")), ["digest"]
    )
    edges = links.selectExpr("id AS a", "root AS b").union(
        rows.select("id", "original")
    )
    rows = join_lookup(
        rows,
        materialize_lookup(find_star_components(edges).withColumnRenamed("node", "id")),
        ["id"],
    )
    n_links = F.coalesce("n_links", F.lit(0))
    return unpack_rows(
        rows,
        n_links=n_links,
        component_id=F.coalesce("component", "id"),
        kept=F.isnull("component"),
    )


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(matrix: np.ndarray) -> QuantisedVectors:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_CODE).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantisedVectors(
        codes.astype(np.int8), scales[:, 0], errors.astype(np.float32)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each candidate left row with masks of the right rows that possibly and certainly meet the threshold."""
    # Dot products of codes are integers, which BLAS computes exactly as long as they fit in the mantissa.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
    )
    right_codes = np.ascontiguousarray(right.codes.T, exact_dtype)
    min_similarity = threshold - _error_bound(left.errors, right.errors.max())
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(right.codes))
    for start in range(0, len(left.codes), batch_size):
        batch = slice(start, start + batch_size)
        products = left.codes[batch].astype(exact_dtype) @ right_codes
        products *= right.scales
        if left is right:
            np.fill_diagonal(products[:, start:], -np.inf)
        # Most rows are pruned by their largest dot product, which avoids computing per-pair bounds.
        for row in start + np.flatnonzero(
            products.max(axis=1) * left.scales[batch] >= min_similarity[batch]
        ):
            margin = products[row - start] * left.scales[row] - np.float32(threshold)
            bound = _error_bound(left.errors[row], right.errors)
            if (is_candidate := margin >= -bound).any():
                yield row, is_candidate, margin >= bound


def _error_bound(left_errors: np.ndarray, right_errors: np.ndarray) -> np.ndarray:
    return (1 + left_errors) * right_errors + (left_errors + _ROUNDING_TOLERANCE)


class _Routing(NamedTuple):
    """Random-hyperplane LSH with ``deals`` hash tables, each bucketing vectors by ``planes`` hyperplanes."""

    deals: int = 1
    planes: int = 0

    @classmethod
    def plan(cls, blocks: float, threshold: float, max_miss: float) -> "_Routing":
        """Size buckets to about one block, with enough hash tables to keep the miss rate within ``max_miss``."""
        num_planes = math.ceil(math.log2(max(blocks, 1)))
        miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
        return cls(
            math.ceil(math.log(max_miss, miss_probability)) if miss_probability else 1,
            num_planes,
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        normals = np.random.default_rng(0).normal(
            size=(matrix.shape[1], self.deals * self.planes)
        )
        return (matrix @ normals > 0).reshape(len(matrix), self.deals, self.planes) @ (
            1 << np.arange(self.planes)
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each by a power of two.

    Scaling preserves cosine similarity and keeps the squared values within floating-point range.
    """
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _encode_vector(vector: Column, routing: _Routing) -> Column:
    """Encode a vector as a struct of its quantised ``codes``, ``scale``, ``error`` and LSH buckets (``cells``)."""

    def encode(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        encoded_groups = []
        for length in np.unique(lengths):
            matrix = _to_scaled_matrix(vectors.filter(lengths == length))
            codes, scales, errors = quantise(matrix)
            fields = [
                [row.tobytes() for row in codes],
                scales,
                errors,
                list(routing.cells(matrix)),
            ]
            encoded_groups.append(
                pa.StructArray.from_arrays(fields, ["codes", "scale", "error", "cells"])
            )
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    return F.arrow_udf(
        encode, "codes binary, scale float, error float, cells array<long>"
    )(vector)


def _build_quantised_blocks(
    distinct: DataFrame, routing: _Routing, block_rows: int
) -> DataFrame:
    """Return one row per blocking key and ``block``, with quantised ``members`` and its ``panel`` of ``panels``."""
    encoded = distinct.select(
        "key",
        "id",
        "copies",
        "digest",
        _encode_vector(F.col("vector"), routing).alias("coded"),
    )
    encoded = materialize(
        encoded.selectExpr(
            "* EXCEPT (coded)", "coded.*", "length(coded.codes) AS length"
        )
    )
    bucketed = encoded.selectExpr("*", "posexplode(cells) AS (deal, cell)")
    sizes = bucketed.groupBy(*_BLOCKING_KEYS).agg(
        F.expr(
            f"ceil(greatest(count(*) / {block_rows}, sum(length) / {_MAX_BLOCK_ELEMENTS})) AS blocks"
        ),
        F.expr(f"ceil(sum(length + {_BYTES_PER_VECTOR}) / {_PANEL_BYTES}) AS panels"),
    )
    # Use as few panels as memory allows, but enough to give each task about two panel pairs.
    min_panels = math.ceil(2 * math.sqrt(_get_shuffle_partitions(distinct)))
    sizes = sizes.withColumn(
        "panels", F.expr(f"least(blocks, greatest(panels, {min_panels}))")
    )
    with_sizes = join_lookup(bucketed, materialize_lookup(sizes), _BLOCKING_KEYS)
    blocks = with_sizes.groupBy(
        *_BLOCKING_KEYS, "panels", F.expr("pmod(digest.low, blocks) AS block")
    )
    blocks = blocks.agg(
        F.expr("collect_list(struct(key, id, copies, codes, scale, error)) AS members")
    )
    return materialize(blocks.withColumn("panel", F.expr("block % panels")))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _screen_tiles(blocks: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Return the links proven by quantised codes alone, and each tile's candidate vectors that need verification.

    Links use the ``_VectorMatcher.report`` schema.
    """
    candidates = blocks.selectExpr(
        *_BLOCKING_KEYS, "block AS low", "block AS high", "block", "inline(members)"
    )
    schema = candidates.selectExpr(
        "*", "copies AS links", "id AS root"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_output_batches(table: pa.Table, **constants: int) -> list[pa.RecordBatch]:
        """Conform candidates or links to the shared output schema, filling missing columns with constants or nulls."""
        for field in arrow_schema:
            if field.name not in table.column_names:
                value = pa.scalar(constants.get(field.name), field.type)
                table = table.append_column(field, pa.repeat(value, len(table)))
        return table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    def screen_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches))
        group_key = group.select([*_BLOCKING_KEYS, "pair"]).to_pylist()[0]
        members = group["members"].combine_chunks()
        member_blocks = group["block"].take(pc.list_parent_indices(members))
        matcher = _VectorMatcher(
            pa.Table.from_struct_array(members.flatten()).append_column(
                "block", member_blocks
            )
        )
        needs_verification = np.zeros(len(matcher.vectors), bool)

        def screen_matches(
            row: int, certain: np.ndarray, uncertain: np.ndarray
        ) -> np.ndarray:
            if group_key["deal"]:
                # Full-precision vectors are needed to check whether an earlier hash table already counted a link.
                certain, uncertain = certain[:0], np.concatenate([certain, uncertain])
            if len(uncertain):
                needs_verification[row] = needs_verification[uncertain] = True
            return certain

        panel_by_block = dict(
            zip(group["block"].to_pylist(), group["panel"].to_pylist())
        )
        for low, high in combinations_with_replacement(sorted(panel_by_block), 2):
            if sorted([panel_by_block[low], panel_by_block[high]]) == group_key["pair"]:
                matcher.link_tile(low, high, threshold, screen_matches)
                yield from to_output_batches(
                    matcher.vectors.filter(needs_verification),
                    low=low,
                    high=high,
                    **group_key,
                )
                needs_verification[:] = False
        yield from to_output_batches(matcher.report())

    paired = blocks.selectExpr("*", "explode(sequence(0, panels - 1)) AS other")
    paired = paired.withColumn("pair", F.sort_array(F.array("panel", "other")))
    # Panel pairs are small but compute-heavy, so prevent AQE from coalescing partitions by size.
    grouped = paired.repartition(
        _get_shuffle_partitions(blocks), *_BLOCKING_KEYS, "pair"
    ).groupBy(*_BLOCKING_KEYS, "pair")
    screened = materialize(grouped.applyInArrow(screen_panels, schema))
    certain_links = screened.where("links IS NOT NULL").select(
        "key", "id", "links", "root"
    )
    return certain_links, screened.where("links IS NULL").select(*candidates.columns)


def _verify_candidate_pairs(
    candidates: DataFrame, distinct: DataFrame, routing: _Routing, threshold: float
) -> DataFrame:
    """Verify the pairs left unresolved by screening and return their links in the ``_VectorMatcher.report`` schema.

    Candidates carry the same codes that were screened, so both stages agree on which pairs are unresolved.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        matcher = _VectorMatcher(tile)
        table_index, low, high = (
            tile[name][0].as_py() for name in ("deal", "low", "high")
        )
        matrix = _to_scaled_matrix(matcher.vectors["vector"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        earlier_buckets = routing.cells(matrix)[:, :table_index]

        def verify_matches(
            row: int, certain: np.ndarray, uncertain: np.ndarray
        ) -> np.ndarray:
            verified = uncertain[
                matrix[uncertain] @ matrix[row] / (norms[uncertain] * norms[row])
                >= threshold
            ]
            if not table_index:
                return verified
            # Count each link only in the first hash table where its vectors share a bucket.
            matches = np.concatenate([certain, verified])
            return matches[
                (earlier_buckets[matches] != earlier_buckets[row]).all(axis=1)
            ]

        matcher.link_tile(low, high, threshold, verify_matches)
        return matcher.report()

    id_type = distinct.schema["id"].dataType.simpleString()
    with_vectors = join_lookup(
        candidates, distinct.select("key", "vector"), ["key"], "inner"
    )
    return with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, f"key long, id {id_type}, links long, root {id_type}"
    )


class _VectorMatcher:
    """Accumulates links between one task's quantised ``vectors``, one tile at a time."""

    def __init__(self, vectors: pa.Table) -> None:
        self.vectors = vectors = vectors.sort_by(
            [("id", "ascending"), ("key", "ascending")]
        )
        codes = np.frombuffer(b"".join(vectors["codes"].to_numpy()), np.int8).reshape(
            len(vectors), -1
        )
        self._quantised = QuantisedVectors(
            codes, vectors["scale"].to_numpy(), vectors["error"].to_numpy()
        )
        self._blocks = vectors["block"].to_numpy()
        self._copies = vectors["copies"].to_numpy()
        self._links = np.zeros(len(vectors), np.int64)
        self._forest = UnionFind(len(vectors))

    def link_tile(
        self,
        low: int,
        high: int,
        threshold: float,
        select_matches: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        """Link each row to the matches that ``select_matches`` picks from its certain and uncertain candidates."""
        in_low = self._blocks == low
        in_high = self._blocks == high
        left, right, rows = map(np.flatnonzero, (in_low, in_high, in_low | in_high))
        sides = [
            QuantisedVectors(*(field[side] for field in self._quantised))
            for side in (left, right)
        ]
        forest = UnionFind(len(rows))
        tile_index = np.cumsum(in_low | in_high) - 1
        for index, is_candidate, is_certain in find_candidate_pairs(
            sides[0], sides[low != high], threshold
        ):
            if low == high:
                is_candidate[: index + 1] = False
            row = left[index]
            matches = select_matches(
                row, right[is_candidate & is_certain], right[is_candidate & ~is_certain]
            )
            self._links[row] += self._copies[matches].sum()
            self._links[matches] += self._copies[row]
            forest.join(tile_index[row], tile_index[matches])
        self._forest.join_pairs(rows, rows[forest.roots])

    def report(self) -> pa.Table:
        """Return each linked vector's ``key``, ``id``, link count (``links``) and smallest connected id (``root``)."""
        keys = self.vectors["key"]
        ids = self.vectors["id"]
        summary = pa.table(
            {
                "key": keys,
                "id": ids,
                "links": self._links,
                "root": ids.take(self._forest.roots),
            }
        )
        return summary.filter(self._links > 0)
