"""Queries that apply each corpus operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm.decontamination import find_benchmark_passages
from arpent.llm.embedding_dedup import find_near_duplicate_vectors
from arpent.llm.language import fit_language_model, identify_language
from arpent.llm.licenses import scan_licenses
from arpent.llm.minhash import MinHash, near_duplicate_components
from arpent.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from arpent.llm.quality import fit_quality_model, score_quality
from arpent.llm.secrets import scan_secrets
from arpent.llm.sharding import assign_shards
from arpent.llm.toxicity import fit_toxicity_model, score_toxicity
from arpent.scratch import materialize

# Source weights (assigned round-robin), the maximum copies per document, and the number of shards.
WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 8
# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with one fifth ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(
        score_quality(docs, fit_quality_model(docs, labels)), "quality", held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with one quarter ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity_model(docs, labels)), "toxicity", held_out
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(
        docs, docs.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    predictions = identify_language(docs, model).withColumn("held_out", held_out)
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language AS lang_pred",
        "language_score AS score",
        "ambiguous",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items' count, ids and minimum edit distance."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark_items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(array_distinct(leaks.item_id))) AS n_items",
        "array_join(sort_array(array_distinct(leaks.item_id)), ',') AS items",
        "array_min(leaks.distance) AS min_distance",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions and labels, all labels, and the maximum template coverage."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.expr("filter(licenses, finding -> finding.phrase)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.coverage), 0) AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capping each source at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_mix(
        sizes,
        assign_cyclic_weights(sizes, WEIGHT_CYCLE),
        MAX_EPOCHS,
        size="size",
        identity=["doc_id"],
    )
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 and flag the one to keep in each cluster."""
    clustered = near_duplicate_components(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of similar byte size, keeping identical texts in the same shard."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.col("text").cast("binary"))
    )
    return assign_shards(docs, shards=SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count, cluster and ``kept`` flag at a cosine similarity threshold of 0.95."""
    clustered = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's ``strong`` findings, plus the spans of all findings."""

    def format_spans(findings: str) -> Column:
        return F.expr(
            f"array_join(transform({findings}, part -> concat_ws(':', part.kind, part.start, part.end)), ',')"
        )

    counts = [
        F.expr(
            f"bigint(size(filter(secrets, part -> part.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("assign", "access", "hex")
    ]
    digest = F.sha2(format_spans("filter(secrets, part -> part.strong)"), 256)
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, score_column: str, held_out: Column
) -> DataFrame:
    predicted = (
        (F.col(score_column) >= DECISION_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    )
