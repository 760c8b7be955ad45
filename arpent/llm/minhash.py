"""Near-duplicate detection with MinHash LSH, a signature prefilter and exact Jaccard verification.

1. One scan computes a fingerprint of each text's shingle set and one LSH bucket key per signature band.
2. Identical shingle sets are deduplicated to one representative, so exact duplicates add no further cost.
3. Buckets with the same leader (lowest-ranked member) are merged into a candidate group, keyed by ``circle``. A
   text is shuffled once per group rather than once per band or pair.
4. Groups are split into blocks that fit in a task. Each block is matched independently and emits a spanning forest.
5. Blocks of the same group are then compared with each other, skipping texts with too many unique shingles to
   match and pairs within the group's largest component. Texts that only share a passage, and very large clusters
   of near duplicates, are therefore processed in linear time.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from arpent.llm.components import UnionFind, find_star_components
from arpent.llm.frames import pack_rows, unpack_rows, with_text_results
from arpent.llm.text import (
    NON_WHITESPACE,
    TokenizedTexts,
    lengths_to_offsets,
    chunks,
    mix64,
    expand_ranges,
)
from arpent.operators.skew import join_lookup, materialize_lookup
from arpent.scratch import materialize

_SKETCH_SCHEMA = "n_shingles long, set_key binary, bands array<long>"
# Per-document overhead, in shingles, added when sizing blocks. It bounds the number of pairs in a block.
_SHINGLES_PER_DOCUMENT = 1000
_CACHE_BLOCK_ELEMENTS = 1 << 16
_MILLION = 1_000_000
_DOCUMENT_KEYS = ["id", "text_key"]


class MinHash:
    """Similarity criteria and hash functions for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at least
    ``threshold``. Words are split on ASCII whitespace, A-Z is lowercased, and shingles are stored as 64-bit
    hashes. LSH banding and the signature prefilter each have a false negative rate of at most ``max_miss`` for
    pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        hashes: int = 160,
        max_miss: float = 5e-6,
        seed: int = 0,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        valid_band_rows = [
            r
            for r in range(1, hashes + 1)
            if (1 - threshold**r) ** (hashes // r) <= max_miss
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{hashes} hashes are too few for a threshold of {threshold}."
            )
        pmf = (
            math.comb(hashes, k) * threshold**k * (1 - threshold) ** (hashes - k)
            for k in range(hashes + 1)
        )
        self.shingle_words = shingle_words
        self.band_rows = max(valid_band_rows)
        self.bands = hashes // self.band_rows
        self.min_agreement = sum(tail_prob <= max_miss for tail_prob in accumulate(pmf))
        self._threshold_millionths = round(threshold * _MILLION)
        self._factors, self._addends = np.random.default_rng(seed).integers(
            1 << 64, size=(2, hashes), dtype=np.uint64
        )

    def is_similar(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        return intersection * _MILLION >= union * self._threshold_millionths

    def sketch(self, texts: pa.Array) -> dict:
        sets = self.shingle_sets(texts)
        banded = self.signatures(sets)[:, : self.bands * self.band_rows].reshape(
            len(sets), self.bands, -1
        )
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_key": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "bands": list(banded.sum(axis=2).view(np.int64)),
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts(texts, NON_WHITESPACE)
        ngrams = words.gram_hashes(self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            shingles = np.sort(
                ngrams[start : min(end, max(start + 1, end - self.shingle_words + 1))]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's bit-mixed minimum under each multiply-add hash (a universal family on 32-bit keys)."""
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) >> np.uint64(32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        minima = np.zeros((len(sets), len(self._factors)), np.uint64)
        step = max(1, _CACHE_BLOCK_ELEMENTS // max(len(keys), 1))
        for batch in (
            slice(start, start + step) for start in range(0, len(self._factors), step)
        ):
            hashed = self._factors[batch, None] * keys
            hashed += self._addends[batch, None]
            minima[non_empty, batch] = np.minimum.reduceat(hashed, starts, axis=1).T
        return mix64(minima)


def near_duplicate_components(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = _MILLION,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` (true for that id).

    A text shorter than a shingle counts as one shingle. Null texts and texts without words never match. Rows with
    a null id never match either, and are kept with a null component. Rows that share an id are one graph node, so
    duplicate rows get the same result. A task holds about twice ``block_shingles`` shingles, or a few very long
    texts; this setting does not affect the result.
    """
    search = _NearDuplicateSearch(
        docs, minhash or MinHash(), id_column, text_column, block_shingles
    )
    sizes = search.sketches.select(*_DOCUMENT_KEYS, "n_shingles").distinct()
    joined = join_lookup(
        join_lookup(search.rows, sizes, _DOCUMENT_KEYS),
        materialize_lookup(search.components()),
        ["id"],
    )
    component_id = F.coalesce("component", "id")
    return unpack_rows(
        joined,
        n_shingles="n_shingles",
        component_id=component_id,
        kept=F.isnull("component"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = _MILLION,
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, unchanged and deduplicated by non-null id."""
    search = _NearDuplicateSearch(
        docs, minhash or MinHash(), id_column, text_column, block_shingles
    )
    dropped_ids = search.components().select("id")
    repeated_ids = materialize(
        search.sketches.groupBy("id")
        .count()
        .filter("id IS NOT NULL AND count > 1")
        .select("id")
    )
    deduped = join_lookup(
        search.rows,
        materialize_lookup(dropped_ids.union(repeated_ids)),
        ["id"],
        "left_anti",
    ).select("row")
    if not repeated_ids.isEmpty():
        versions = join_lookup(
            search.rows,
            materialize_lookup(repeated_ids.subtract(dropped_ids)),
            ["id"],
            "left_semi",
        )
        deduped = deduped.union(
            versions.groupBy("id")
            .agg(F.min_by("row", "text_key").alias("row"))
            .select("row")
        )
    return unpack_rows(deduped)


class _NearDuplicateSearch:
    """Near-duplicate search over one corpus. Texts are read once for ``sketches`` and again for the candidates."""

    def __init__(
        self,
        docs: DataFrame,
        minhash: MinHash,
        id_column: str,
        text_column: str,
        block_size: int,
    ) -> None:
        self._minhash = minhash
        self._block_size = block_size
        text = F.col(text_column).cast("string")
        self.rows = pack_rows(docs, id=id_column, text=text, text_key=F.xxhash64(text))
        sketched = with_text_results(self.rows, "text", minhash.sketch, _SKETCH_SCHEMA)
        self.sketches = materialize(
            sketched.select(*_DOCUMENT_KEYS, "n_shingles", "set_key", "bands")
        )

    def components(self) -> DataFrame:
        """Return ``id`` and ``component`` for each document connected to a smaller id."""
        sketches = self.sketches.filter("id IS NOT NULL AND n_shingles > 0")
        representative = F.min(F.struct(*_DOCUMENT_KEYS, "n_shingles", "bands")).alias(
            "first"
        )
        distinct_sets = sketches.groupBy("set_key").agg(
            representative, F.count("*").alias("copies")
        )
        distinct_sets = materialize(
            distinct_sets.select("set_key", "copies", "first.*")
        )
        representative_ids = distinct_sets.filter("copies > 1").selectExpr(
            "set_key", "id AS b"
        )
        exact_edges = join_lookup(
            sketches.selectExpr("set_key", "id AS a"),
            representative_ids,
            ["set_key"],
            "inner",
        )

        members = self._in_blocks(_group_lsh_candidates(distinct_sets), ["circle"])
        candidates = materialize(_get_member_texts(members, self.rows))
        # Replicate the leader to every block of its group to connect highly similar texts across blocks.
        blocks = F.expr(
            "explode(if(rank = circle, sequence(0, blocks - 1), array(block)))"
        )
        tiles = members.withColumn("block", blocks).withColumn("other", F.col("block"))
        block_edges = materialize(self._link_tiles(tiles, candidates))
        components = find_star_components(
            block_edges.union(exact_edges.drop("set_key"))
        )

        multi_block_members = members.filter("blocks > 1").select(
            "circle", *_DOCUMENT_KEYS, "n_shingles"
        )
        if not multi_block_members.isEmpty():
            tiles = self._open_tiles(
                self._without_loners(multi_block_members, candidates), components
            )
            components = find_star_components(
                self._link_tiles(tiles, candidates).union(components)
            )
        return components.withColumnRenamed("node", "id")

    def _in_blocks(self, members: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the number of ``blocks`` required for each key and assign each member to a ``block``."""
        members = materialize(members)
        n_blocks = f"least(count(*), ceil(sum(n_shingles + {_SHINGLES_PER_DOCUMENT}) / {self._block_size})) AS blocks"
        large_groups = materialize_lookup(
            members.groupBy(*keys).agg(F.expr(n_blocks)).filter("blocks > 1")
        )
        with_block_counts = join_lookup(members, large_groups, keys).fillna(
            {"blocks": 1}
        )
        return with_block_counts.withColumn(
            "block", F.expr("pmod(xxhash64(circle, text_key), blocks)")
        )

    def _without_loners(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Prune members whose fraction of shared shingles, an upper bound on similarity, is below the threshold."""
        minhash = self._minhash

        def extract_shingles(texts: pa.Array) -> dict:
            return {
                "shingles": [
                    shingles.view(np.int64) for shingles in minhash.shingle_sets(texts)
                ]
            }

        distinct_texts = _get_member_texts(members, candidates).dropDuplicates(
            _DOCUMENT_KEYS
        )
        sets = with_text_results(
            distinct_texts, "text", extract_shingles, "shingles array<long>"
        )
        doc_freqs = sets.select(
            *_DOCUMENT_KEYS, F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        doc_freqs = doc_freqs.agg(
            *(F.min(name).alias(name) for name in _DOCUMENT_KEYS),
            F.count("*").alias("holders"),
        )
        unique_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy(*_DOCUMENT_KEYS)
            .agg(F.count("*").alias("own"))
        )
        can_match = minhash.is_similar(
            F.expr("n_shingles - zeroifnull(own)"), F.col("n_shingles")
        )
        return (
            members.join(unique_counts, _DOCUMENT_KEYS, "left")
            .filter(can_match)
            .drop("own")
        )

    def _open_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Pair each block outside its group's largest component (``core``) with every ``other`` block in the group."""
        labelled = join_lookup(
            members, components.withColumnRenamed("node", "id"), ["id"]
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
        component_sizes = labelled.groupBy("circle", "component").count()
        cores = component_sizes.groupBy("circle").agg(
            F.expr("max(struct(count, component)).component AS core")
        )
        with_core = join_lookup(labelled, materialize_lookup(cores), ["circle"])
        blocked = self._in_blocks(
            with_core.withColumn("outside", F.expr("component != core")),
            ["circle", "outside"],
        )
        # Non-core blocks are numbered from -1 downwards, core blocks from 0 upwards.
        blocked = blocked.withColumn("block", F.expr("if(outside, -1 - block, block)"))
        block_ranges = blocked.groupBy("circle").agg(
            F.min("block").alias("lowest"), F.max("block").alias("highest")
        )
        with_ranges = join_lookup(
            blocked,
            materialize_lookup(block_ranges.filter("lowest < 0")),
            ["circle"],
            "inner",
        )
        return with_ranges.withColumn(
            "other", F.expr("explode(sequence(lowest, if(block < 0, highest, -1)))")
        )

    def _link_tiles(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return spanning forest edges ``a``-``b`` for the matches in each tile (a ``block`` and ``other`` pair)."""
        minhash = self._minhash

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            roots = _find_component_roots(tile, minhash)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.table(
                {
                    "a": tile["id"].take(non_roots),
                    "b": tile["id"].take(roots[non_roots]),
                }
            )

        tile_texts = tiles.join(
            _get_member_texts(tiles, candidates).dropDuplicates(_DOCUMENT_KEYS),
            _DOCUMENT_KEYS,
        ).selectExpr(
            "struct(circle, least(block, other) AS low, greatest(block, other) AS high) AS tile",
            "block <= other AS is_left",
            "block >= other AS is_right",
            "id",
            "text",
        )
        id_type = tile_texts.schema["id"].dataType.simpleString()
        return tile_texts.groupBy("tile").applyInArrow(
            find_spanning_edges, f"a {id_type}, b {id_type}"
        )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_keys = materialize_lookup(members.select(*_DOCUMENT_KEYS).distinct())
    return join_lookup(
        texts.select(*_DOCUMENT_KEYS, "text"), member_keys, _DOCUMENT_KEYS, "left_semi"
    )


def _group_lsh_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's lowest ``rank`` as the group key ``circle``."""
    # Ranks are hashes that sort heavily duplicated texts first, since near duplicates tend to cluster around them.
    rank_expr = (
        "shiftrightunsigned(text_key, 8) - shiftleft(least(copies, 127), 56) AS rank"
    )
    entries = distinct_sets.selectExpr(rank_expr, "explode(bands) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        F.min("rank").alias("circle"), F.count("*").alias("size")
    )
    groups = (
        join_lookup(entries, buckets.filter("size > 1"), ["bucket"], "inner")
        .select("circle", "rank")
        .distinct()
    )
    return groups.join(
        distinct_sets.selectExpr(rank_expr, *_DOCUMENT_KEYS, "n_shingles"), "rank"
    )


def _find_component_roots(tile: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return, for each row of the tile, the smallest row index connected to it by verified matches."""
    set_batches = [
        minhash.shingle_sets(texts) for texts in chunks(tile["text"].combine_chunks())
    ]
    # One byte per MinHash value is enough for the prefilter: collisions only let more candidate pairs through.
    signatures = np.vstack(
        [minhash.signatures(sets).astype(np.uint8) for sets in set_batches]
    )
    sets = list(chain.from_iterable(set_batches))
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_row = np.zeros(len(encoded.dictionary), bool)
    pending = tile["is_right"].to_numpy().copy()
    union_find = UnionFind(len(tile))
    for row in np.flatnonzero(tile["is_left"].to_numpy()):
        pending[row] = False
        candidates = np.flatnonzero(
            pending & (union_find.roots != union_find.roots[row])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= minhash.min_agreement
        ]
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row[row_codes] = True
        is_shared = in_row[codes[expand_ranges(offsets[candidates], sizes[candidates])]]
        in_row[row_codes] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_find.join(
            row,
            candidates[
                minhash.is_similar(n_shared, sizes[row] + sizes[candidates] - n_shared)
            ],
        )
    return union_find.roots
