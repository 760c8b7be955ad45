import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm.license_templates import TEMPLATES, Template
from arpent.llm.licenses import scan_licenses
from arpent.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)

MIT_NOTICE = re.findall(
    r"\w+", next(t.text for t in TEMPLATES if t.label == "mit" and not t.phrase)
)


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        matching_suffixes = (
            text[start:end]
            for start in range(end)
            if any(text[start:end] in seq for seq in sequences)
        )
        longest = next(matching_suffixes, "")
        assert length == len(longest)
        end_positions = {
            (n, e)
            for n, s in enumerate(sequences)
            for e in range(1, len(s) + 1)
            if s[:e].endswith(longest)
        }
        assert set(automaton.ends[state]) == end_positions


def test_finds_all_phrase_occurrences():
    vocabulary = [
        "MIT",
        "license",
        "Apache",
        "general",
        "Public",
        "the",
        "GNU",
        "licensé",
        "mit_license",
        "-",
        "\n",
    ]
    texts = [
        " ".join(random.Random(seed).choices(vocabulary, k=seed)) for seed in range(200)
    ] + EDGE_CASE_TEXTS
    scanned_df = scan_licenses(documents(texts))
    for text, n_words, findings in zip(
        texts,
        collect_ordered_by_id(scanned_df, "n_words"),
        collect_ordered_by_id(scanned_df, "licenses"),
    ):
        tokens = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        phrases = [
            (t.label, t.text.lower().encode().split()) for t in TEMPLATES if t.phrase
        ]
        expected = [
            (pos, label)
            for pos in range(len(tokens))
            for label, p in phrases
            if tokens[pos : pos + len(p)] == p
        ]
        assert n_words == len(tokens)
        assert [
            (finding["first_word"], finding["label"])
            for finding in findings
            if finding["phrase"]
        ] == expected


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order():
    first, second, third = (
        " ".join(MIT_NOTICE[start : start + 20]) for start in (0, 22, 44)
    )
    notices = [
        f"{first} as the case may be {second},\n# {third}",
        f"{first} {generate_text(13, 0)} {second} {generate_text(13, 1)} {third}",
        f"{third} {second} {first}",
    ]
    texts = [
        f"é😀 {generate_text(30, 2)}. {notice}. {generate_text(30, 3)}"
        for notice in notices
    ]
    (chained_match,), long_gap_matches, reversed_matches = collect_ordered_by_id(
        scan_licenses(documents(texts)), "licenses"
    )
    assert (chained_match["label"], chained_match["coverage"]) == (
        "mit",
        60 / len(MIT_NOTICE),
    )
    assert (chained_match["first_word"], chained_match["last_word"]) == (31, 95)
    assert texts[0][chained_match["start"] : chained_match["end"]] == notices[0]
    assert long_gap_matches == reversed_matches == []


def test_finds_every_template_occurrence_with_full_coverage():
    findings_per_doc = collect_ordered_by_id(
        scan_licenses(documents(f"{template.text}\n" * 300 for template in TEMPLATES)),
        "licenses",
    )
    for template, findings in zip(TEMPLATES, findings_per_doc):
        matches = [
            (finding["label"], finding["phrase"], finding["coverage"])
            for finding in findings
        ]
        assert matches.count((template.label, template.phrase, 1)) == 300


def test_rejects_single_word_template():
    with pytest.raises(ValueError):
        scan_licenses(documents(["a"]), [Template("short", "Unlicense")])
