"""Build training shards from raw documents: language ID, near-deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from arpent.llm.decontamination import drop_contaminated
from arpent.llm.language import drop_unidentified, fit_language_model
from arpent.llm.minhash import drop_near_duplicates
from arpent.llm.mixing import assign_cyclic_weights, mix_sources
from arpent.llm.queries import MAX_EPOCHS, SHARDS, WEIGHT_CYCLE, read_table
from arpent.llm.sharding import assign_shards
from arpent.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on ``lang`` and drop documents with no letters or an ambiguous language. Keep all if none is labelled."""
    model = fit_language_model(docs, docs.selectExpr("doc_id", "lang AS label"))
    return drop_unidentified(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even with up to 20% of its words edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, for at most three epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes, adding ``size``, ``shard`` and the ``slot`` in that shard."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
