"""Mix sources to target weights using capped water-filling and seeded resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column
from arpent.llm.frames import fingerprint, pack_rows, unpack_rows
from arpent.llm.running import hash_slice, with_exclusive_running_total
from arpent.operators.skew import broadcast_if_small, join_lookup, materialize_lookup
from arpent.scratch import materialize


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return F.coalesce(
        F.regexp_count(as_column(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = (
        docs.selectExpr(f"`{source_column}` AS source")
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    sliced = materialize(
        sources.repartitionByRange("is_null", "source").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    ranked = with_exclusive_running_total(sliced, [], ["is_null", "source"], F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("before") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    budget_ratio: float = 1.0,
    seed: int = 0,
    size: ColumnOrName | None = None,
    source_column: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The budget is ``budget_ratio`` times the total size (by default, the word count of ``text``). It is allocated
    in proportion to the ``weight`` of each ``source`` in ``weights``. Targets are capped at ``max_epochs`` times
    the source size. The excess is redistributed by weight, or left unused once all sources are capped. Each row is
    included once per whole epoch of its source. For the fractional epoch, rows are sampled in order of a seeded
    hash of their ``identity`` columns until the target is met to within half a document. The result does not
    depend on partitioning, and texts are not shuffled.

    Null is treated as a regular source. A source is not sampled if its weight is missing, null or not positive, or
    if its size is zero. A source listed more than once uses its largest weight. Null and negative sizes count as
    zero. Rows with the same identity are included or excluded together.
    """
    planned = _build_mix_plan(
        docs, weights, max_epochs, budget_ratio, seed, size, source_column, identity
    )
    return unpack_rows(
        planned,
        size="size",
        source_size="source_size",
        target="target",
        copies="copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    budget_ratio: float = 1.0,
    seed: int = 0,
    size: ColumnOrName | None = None,
    source_column: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as ``plan_mix`` specifies."""
    planned = _build_mix_plan(
        docs, weights, max_epochs, budget_ratio, seed, size, source_column, identity
    )
    return unpack_rows(
        planned.selectExpr("row", "explode(array_repeat(true, int(copies)))")
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float,
    budget_ratio: float,
    seed: int,
    size: ColumnOrName | None,
    source_column: str,
    identity: Sequence[str],
) -> DataFrame:
    if not (max_epochs > 0 and budget_ratio >= 0):
        raise ValueError("max_epochs must be positive and budget_ratio not negative.")
    size = F.greatest(
        word_count("text") if size is None else as_column(size).cast("long"), F.lit(0)
    )
    rows = pack_rows(
        docs,
        source=_source_key(source_column),
        size=size,
        draw=F.xxhash64(F.lit(seed), *identity),
    )
    sizes_by_hash = materialize(
        rows.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )

    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    valid_weights = valid_weights.groupBy(_source_key("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes_by_hash.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = sources.join(valid_weights, "source", "left").fillna({"weight": 0.0})
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    total_size, max_source_rows, n_sources = sources.selectExpr(
        "sum(source_size)", "max(rows)", "count(*)"
    ).first()

    size_per_weight = _solve_size_per_weight(sources, budget_ratio * (total_size or 0))
    targets = sources.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * size_per_weight).alias("target"),
    )
    targets = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )

    sliced = sizes_by_hash.withColumn(
        "slice", hash_slice(docs.sparkSession, "draw", max_source_rows or 0)
    )
    running_totals = with_exclusive_running_total(
        sliced, ["source"], ["draw"], F.col("size")
    )
    fractional_epoch = join_lookup(
        running_totals, broadcast_if_small(targets, n_sources), ["source"]
    ).filter("before + size / 2 < target - epochs * source_size")
    hash_cutoffs = fractional_epoch.groupBy("source").agg(
        F.max("draw").alias("last_draw")
    )
    plan = materialize_lookup(targets.join(hash_cutoffs, "source", "left"))
    return join_lookup(rows, plan, ["source"]).withColumn(
        "copies", F.expr("epochs + if(draw <= last_draw, 1, 0)")
    )


def _source_key(column_name: str) -> Column:
    """Return a fixed-width, non-null join key, so the lookup table's size can be estimated from the source count."""
    return fingerprint(F.col(column_name).cast("string"))


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the size per unit of weight that exhausts the budget, with each source limited to its ``cap``."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * size_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped
