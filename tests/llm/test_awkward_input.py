"""Test every operator and stage on nulls, empty and very long texts, duplicates, name collisions and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from arpent.llm.decontamination import find_benchmark_passages
from arpent.llm.embedding_dedup import find_near_duplicate_vectors
from arpent.llm.language import fit_language_model, identify_language
from arpent.llm.licenses import scan_licenses
from arpent.llm.minhash import near_duplicate_components
from arpent.llm.mixing import assign_cyclic_weights, plan_mix
from arpent.llm.quality import fit_quality_model, score_quality
from arpent.llm.secrets import scan_secrets
from arpent.llm.sharding import assign_shards
from arpent.llm.toxicity import fit_toxicity_model, score_toxicity
from arpent.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, generate_text
from tests.support import make_arrow_table, make_df, to_sorted_tuples

BENCHMARK_ITEMS = (
    "item_id long, text string",
    [(1, generate_text(20, 5)), (None, generate_text(20, 6)), (2, None)],
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row id label draw slice before group digest key component found c0 count weight text_key".split()


def make_parity_labels(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "doc_id % 2 AS label", "'other' AS text")


OPERATORS = {
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, make_parity_labels(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_parity_labels(docs))
    ),
    "language language_score ambiguous": lambda docs: identify_language(
        docs, fit_language_model(docs, docs.selectExpr("doc_id", "lang AS label"))
    ),
    "leaks": lambda docs: find_benchmark_passages(docs, make_df(*BENCHMARK_ITEMS)),
    "n_words licenses": scan_licenses,
    "secrets": scan_secrets,
    "n_shingles component_id kept": near_duplicate_components,
    "n_links component_id kept": lambda docs: find_near_duplicate_vectors(
        docs, id_column="doc_id"
    ),
    "size source_size target copies": lambda docs: plan_mix(
        docs, assign_cyclic_weights(docs, (2, 1))
    ),
    "size shard slot": lambda docs: assign_shards(docs, shards=3),
}


@pytest.fixture(scope="module")
def awkward() -> DataFrame:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400_000, 0),
        generate_text(20, 5),
        generate_text(20, 6),
    ]
    rows = [
        (n, text, ["north", "south", None][n % 3], ["a", None][n % 2], None)
        for n, text in enumerate(texts)
    ]
    rows += [
        (None, generate_text(30, 1), "north", "a", 1),
        (None,) * 5,
        (50, generate_text(30, 2), "north", "", 1),
    ] * 2
    return materialize(
        make_df(DOCUMENT_SCHEMA, rows).withColumn(
            "embedding", F.array(F.length("text"), F.lit(9))
        )
    )


def with_clashing_columns(docs: DataFrame, names: list[str]) -> DataFrame:
    return docs.select("*", *(F.lit("mine").alias(name) for name in names))


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(
    added, awkward, monkeypatch
):
    # Disable broadcasting so that lookups use shuffle joins, as they do on a large corpus.
    monkeypatch.setattr("arpent.operators.skew.MAX_BROADCAST_ROWS", -1)
    extra_columns = [*INTERNAL_COLUMN_NAMES, "a.b", "`", "twice", "twice"]
    result = OPERATORS[added](
        with_clashing_columns(awkward, [*extra_columns, *added.upper().split()])
    )
    assert result.columns == [*awkward.columns, *extra_columns, *added.split()]
    rows = result.collect()
    column_count = len(awkward.columns)
    assert Counter(row[:5] for row in rows) == Counter(
        row[:5] for row in awkward.collect()
    )
    assert {
        value
        for row in rows
        for value in row[column_count : column_count + len(extra_columns)]
    } == {"mine"}
    assert all(
        row[name] is not None
        for row in rows
        if row.doc_id is not None
        for name in added.split()
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(added, awkward):
    result = OPERATORS[added](materialize(awkward.filter("doc_id < 0")))
    assert (
        result.columns == [*awkward.columns, *added.split()] and result.collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_input_columns_and_values(
    name, stage, spark, awkward, tmp_path
):
    pq.write_table(make_arrow_table(*BENCHMARK_ITEMS), tmp_path / "benchmark.parquet")
    docs = with_clashing_columns(
        awkward.drop("embedding"),
        [*INTERNAL_COLUMN_NAMES, "kept", "leaks", "copies", "ambiguous"],
    )
    result = stage(spark, docs, str(tmp_path))
    assert result.columns == docs.columns + ["size", "shard", "slot"] * (
        name == "sharding"
    )
    assert (
        set()
        < set(to_sorted_tuples(result, *docs.columns))
        <= set(to_sorted_tuples(docs))
    )
    assert (
        stage(spark, materialize(docs.filter("doc_id < 0")), str(tmp_path)).collect()
        == []
    )
