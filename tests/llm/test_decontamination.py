"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm.decontamination import (
    find_fuzzy_matches,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import make_df, to_sorted_tuples

BENCHMARK_ITEMS = [
    words(size, 1000 + size) for size in (5, 9, 15, 23, 39, 60, 100, 300)
]


def benchmark(texts):
    return make_df("item_id long, text string", list(enumerate(texts)))


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for column, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[column] + (source_word != target_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(item: list[str], num_edits: int, seed: int) -> list[str]:
    rng, item = random.Random(seed), list(item)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(item)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        item[position : position + num_deleted] = ["changed"] * num_inserted
    return item


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=7),
    st.lists(st.integers(0, 3), max_size=10),
)
def test_best_fuzzy_match_has_minimum_edit_distance(item, text):
    distance, start, end = next(
        find_fuzzy_matches(np.array(item), np.array(text), len(item))
    )
    passages = [
        text[low:high] for high in range(len(text) + 1) for low in range(high + 1)
    ]
    assert (
        distance
        == edit_distance(item, text[start:end])
        == min(edit_distance(item, p) for p in passages)
    )


def test_recall_meets_target_at_max_edits_with_exact_distances():
    cases = [(seed % len(BENCHMARK_ITEMS), seed) for seed in range(480)]
    texts = [
        words(seed % 3 * 20, seed)
        + apply_random_edits(
            BENCHMARK_ITEMS[item_id], len(BENCHMARK_ITEMS[item_id]) // 5, seed
        )
        + words(seed % 5 * 9, -seed)
        for item_id, seed in cases
    ]
    docs_df = documents(map(" ".join, texts))
    benchmark_df = benchmark(map(" ".join, BENCHMARK_ITEMS))
    leaks_per_doc = collect_ordered_by_id(
        find_benchmark_passages(docs_df, benchmark_df), "leaks"
    )
    assert sum(len(leaks) == 1 for leaks in leaks_per_doc) >= 0.99 * len(texts)
    for (item_id, _), text, leaks in list(zip(cases, texts, leaks_per_doc))[:60]:
        for leak in leaks:
            passage = text[leak["first_word"] : leak["last_word"] + 1]
            assert (leak["item_id"], leak["distance"]) == (
                item_id,
                edit_distance(BENCHMARK_ITEMS[item_id], passage),
            )


def test_ignores_items_over_edit_limit_or_split_across_documents():
    item = BENCHMARK_ITEMS[4]
    edited_item = [
        "other" if index % 5 == 2 else word for index, word in enumerate(item)
    ]
    texts = [
        *map(" ".join, (edited_item, item[:20], item[20:], item[::-1])),
        generate_text(5000, 0),
        *EDGE_CASE_TEXTS,
    ]
    assert not any(
        collect_ordered_by_id(
            find_benchmark_passages(documents(texts), benchmark([" ".join(item)])),
            "leaks",
        )
    )


def test_detects_items_regardless_of_case_punctuation_whitespace_or_offset():
    items = [
        "Où est l'école, s'il vous plaît?",
        "这是一个虚构的测试问题",
        None,
        "",
        "too short",
        "这是一个虚构的测试问题",
    ]
    texts = [
        f"{generate_text(200_000, 0)} «OÙ  EST L’ÉCOLE\ns’il vous plaît»",
        "前文这是一个虚构的考试问题后文",
        "too short",
    ]
    leaks_per_doc = collect_ordered_by_id(
        find_benchmark_passages(documents(texts), benchmark(items)), "leaks"
    )
    actual = [[tuple(leak.values()) for leak in leaks] for leaks in leaks_per_doc]
    assert actual == [[(200_000, 200_007, 0, 0)], [(2, 12, 1, 1)], []]


def test_reports_consecutive_occurrences_as_separate_leaks():
    docs_df = documents([" ".join(BENCHMARK_ITEMS[2] * 3)])
    benchmark_df = benchmark([" ".join(BENCHMARK_ITEMS[2])])
    (leaks,) = collect_ordered_by_id(
        find_benchmark_passages(docs_df, benchmark_df), "leaks"
    )
    assert [(leak["first_word"], leak["last_word"]) for leak in leaks] == [
        (0, 14),
        (15, 29),
        (30, 44),
    ]


def test_benchmark_exceeding_index_size_is_searched_in_batches():
    docs_df = documents([" ".join(sum(BENCHMARK_ITEMS, [])), generate_text(100, 1)])
    result_df = find_benchmark_passages(
        docs_df, benchmark(map(" ".join, BENCHMARK_ITEMS)), index_bytes=80_000
    )
    assert [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_ordered_by_id(result_df, "leaks")
    ] == [list(range(len(BENCHMARK_ITEMS))), []]


def test_drop_contaminated_preserves_clean_rows_and_is_noop_for_empty_benchmark():
    docs_df = documents([" ".join(BENCHMARK_ITEMS[2]), "clean", None])
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark([" ".join(BENCHMARK_ITEMS[2])]))
    ) == [(1, "clean"), (2, None)]
    assert drop_contaminated(docs_df, benchmark([])).count() == 3
