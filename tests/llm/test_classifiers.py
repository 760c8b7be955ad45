"""Classifier tests. All languages, low-quality texts and toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm.language import (
    LanguageModel,
    codewords,
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from arpent.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_term_frequencies,
)
from arpent.llm.sampling import sample_labelled_docs
from arpent.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    SYLLABLES,
    collect_ordered_by_id,
    documents,
    labels,
    generate_text,
    words,
)
from tests.support import make_df, to_sorted_tuples

TOXIC_WORDS = ("grobnak", "snorfel", "plimwit", "kalomirupdolt")
BLANK_TEXTS = [None, "", " \n"]


def generate_low_quality_text(seed: int) -> str:
    add_noise = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} ###",
        lambda word: f"{word} " * 5,
    ][seed % 3]
    return " ".join(map(add_noise, words(40, seed)))


def generate_toxic_text(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)
    tokens = words(length, seed)
    for index in rng.sample(range(length), 2 + length // 50):
        tokens[index] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def quality_model():
    texts = [generate_text(60, seed) for seed in range(90)] + [
        generate_low_quality_text(seed) for seed in range(30)
    ]
    return fit_quality_model(
        documents(texts + BLANK_TEXTS), labels([1] * 90 + [0] * 30 + [1] * 3)
    )


@pytest.fixture(scope="module")
def language_model():
    languages = list(SYLLABLES) * 20
    texts = [
        generate_text(100, seed, language) for seed, language in enumerate(languages)
    ]
    return fit_language_model(
        documents([*texts, None, "123", "abc"]),
        labels([*languages, "a", "b", None], "string"),
    )


def test_sample_is_capped_per_label_and_excludes_nulls_and_duplicates():
    docs = make_df(
        "doc_id long, text string",
        [(n, f"text {n}") for n in range(300)] * 2 + [(None, "a"), (300, None)],
    )
    labels_df = labels([0] * 290 + [1] * 5 + [None] * 5 + [1])
    sample_df = sample_labelled_docs(
        docs, labels_df.union(labels_df), 40, True, "doc_id", "text", seed=0
    )
    assert to_sorted_tuples(sample_df.groupBy("label").count()) == [(0, 20), (1, 5)]


def test_quality_separates_unseen_high_and_low_quality_texts(quality_model):
    texts = [generate_text(10 + seed, seed) for seed in range(100, 130)] + [
        generate_low_quality_text(seed) for seed in range(100, 130)
    ]
    scores = collect_ordered_by_id(
        score_quality(documents(texts + BLANK_TEXTS), quality_model), "quality"
    )
    assert (
        min(scores[:30]) > 0.9 and max(scores[30:60]) < 0.1 and scores[60:] == [0, 0, 0]
    )


def test_quality_matches_exact_weighted_knn(quality_model):
    texts = [
        f"{generate_text(10 + 3 * seed, seed)} {generate_low_quality_text(seed)}"
        for seed in range(40)
    ]
    expected = []
    for vector in compute_term_frequencies(pa.array(texts)) @ quality_model.projection:
        similarities = quality_model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-15:]
        expected.append(
            np.average(quality_model.labels[nearest], weights=similarities[nearest])
        )
    assert any(0 < score < 1 for score in expected)
    scored_df = score_quality(
        documents(texts), quality_model, neighbours=15, sharpness=1
    )
    assert collect_ordered_by_id(scored_df, "quality") == pytest.approx(expected)


def test_quality_includes_tied_neighbours_and_defaults_to_half_without_training_data():
    docs = documents(["one and the same", "one and the same"])
    tied_df = score_quality(docs, fit_quality_model(docs, labels([0, 1])), neighbours=1)
    untrained_df = score_quality(docs, fit_quality_model(docs, labels([None, 7])))
    assert (
        collect_ordered_by_id(tied_df, "quality")
        == collect_ordered_by_id(untrained_df, "quality")
        == pytest.approx([0.5, 0.5])
    )


def test_toxicity_detects_unseen_toxic_texts_of_any_length_and_ignores_similar_words():
    texts = [generate_toxic_text(seed, 40 + 5 * seed) for seed in range(60)] + [
        generate_text(seed, seed) for seed in range(60, 360)
    ]
    model = fit_toxicity_model(
        documents(texts + BLANK_TEXTS), labels([1] * 60 + [0] * 300 + [1, 0, None])
    )
    toxic = [
        generate_toxic_text(seed, length).upper()
        for seed in range(500, 510)
        for length in (20, 200, 5000)
    ]
    clean = [
        generate_text(length, seed) + " kalomirup"
        for seed in range(600, 610)
        for length in (2, 200, 5000)
    ]
    scores = collect_ordered_by_id(
        score_toxicity(documents(toxic + clean + BLANK_TEXTS), model), "toxicity"
    )
    assert min(scores[:30]) > 0.3 > max(scores[30:60]) and scores[60:] == [0, 0, 0]


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([0] * 40, 0, 0.1), ([1] * 40, 0.9, 1)]
)
def test_toxicity_falls_back_to_prior_when_a_class_is_missing(known, low, high):
    model = fit_toxicity_model(
        documents(generate_text(30, seed) for seed in range(40)), labels(known)
    )
    scores = collect_ordered_by_id(
        score_toxicity(documents([generate_text(30, 99), "unlike any example"]), model),
        "toxicity",
    )
    assert low <= min(scores) and max(scores) <= high


def test_toxicity_training_respects_max_sample_bytes():
    docs = documents(
        [generate_toxic_text(seed, 3000) for seed in range(20)]
        + [generate_text(20, seed) for seed in range(50)]
    )
    model = fit_toxicity_model(
        docs, labels([1] * 20 + [0] * 50), max_sample_bytes=15_000
    )
    assert b"grobnak" not in model.toxic


def test_identifies_language_of_unseen_documents_from_full_text(language_model):
    cases = [
        (generate_text(length, 900 + length, language), language)
        for language in SYLLABLES
        for length in (4, 30, 50_000)
    ]
    cases += [
        (
            f"{generate_text(500, 1, 'south')} {generate_text(5000, 2, 'north')}",
            "north",
        ),
        (generate_text(9, 3, "east").upper(), "east"),
    ]
    identified_df = identify_language(
        documents(text for text, _ in cases), language_model
    )
    assert collect_ordered_by_id(identified_df, "language") == [
        language for _, language in cases
    ]
    assert not any(collect_ordered_by_id(identified_df, "ambiguous"))


def test_texts_without_letters_are_undetermined_and_unknown_script_is_ambiguous(
    language_model,
):
    docs = documents([*BLANK_TEXTS, "12 + 3 … 😀", "漢字", generate_text(20, 0)])
    predictions = to_sorted_tuples(
        identify_language(docs, language_model),
        "doc_id",
        "language",
        "language_score",
        "ambiguous",
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0, True)] * 4
    assert predictions[4][1] in SYLLABLES
    assert to_sorted_tuples(drop_unidentified(docs, language_model), "doc_id") == [(5,)]


def test_language_identification_handles_invalid_utf8():
    # Deliberately corrupt the synthetic text with invalid UTF-8 bytes.
    docs = documents([generate_text(20, 0)]).selectExpr(
        "doc_id", "string(binary(text) || X'FFC3') AS text"
    )
    assert collect_ordered_by_id(
        identify_language(docs, fit_language_model(docs, labels(["a"], "string"))),
        "language",
    ) == ["a"]


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0, True)), (["only"], ("only", 1, False))]
)
def test_language_model_handles_zero_or_one_language(known, expected):
    docs = documents([generate_text(20, 0)])
    identified_df = identify_language(
        docs, fit_language_model(docs, labels(known, "string"))
    )
    assert to_sorted_tuples(
        identified_df, "language", "language_score", "ambiguous"
    ) == [expected]


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (5, 3), (40, 6)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    rng = np.random.default_rng(0)
    codebook = codewords(languages, rng)
    bit_flips = rng.permuted(
        np.tile(
            np.where(np.arange(codebook.shape[1]) < wrong_bits, -1, 1), (languages, 1)
        ),
        axis=1,
    )
    model = LanguageModel(
        (), codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.zeros(0)
    )
    assert model.decode(2.0 * codebook * bit_flips).argmax(axis=1).tolist() == list(
        range(languages)
    )
