"""Size-limited sampling of labelled texts for training the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.operators.skew import broadcast_if_small
from arpent.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    balanced: bool,
    id_column: str,
    text_column: str,
    seed: int,
) -> DataFrame:
    """Sample at most ``max_examples`` documents and return their ``text`` and ``label``.

    ``labels`` must contain the id column and ``label``. Ids are sampled by a seeded hash before any text is read.
    If ``balanced``, each label gets an equal quota. Rows with a null id, label or text are dropped, and the result
    is deduplicated by text and label.
    """
    labelled = labels.select(F.col(id_column).alias("id"), "label").dropna().distinct()
    labelled = materialize(
        labelled.withColumn("stratum", F.col("label") if balanced else F.lit(0))
    )
    strata = materialize(labelled.groupBy("stratum").agg(F.count("*").alias("size")))
    n_strata = strata.count()
    if n_strata > max_examples:
        raise ValueError(f"{max_examples} examples are too few for {n_strata} labels.")
    quota = max_examples // max(n_strata, 1)
    # Downsample to about twice the quota first, so each stratum is small enough to rank in one task.
    labelled = labelled.withColumn(
        "draw", F.xxhash64(F.lit(seed), "id") / float(1 << 64) + 0.5
    )
    downsampled = labelled.join(broadcast_if_small(strata, n_strata), "stratum").filter(
        f"draw * size <= {2 * quota + 50}"
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy("draw", "id", "label")
    )
    sampled = downsampled.select("id", "label", rank.alias("rank")).filter(
        f"rank <= {quota}"
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    ).dropna()
    examples = texts.join(broadcast_if_small(sampled, max_examples), "id")
    deduped = examples.groupBy("id", "label").agg(
        F.make_valid_utf8(F.min("text")).alias("text")
    )
    return deduped.select("text", "label").distinct()
