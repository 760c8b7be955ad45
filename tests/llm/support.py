"""Synthetic test corpora and helpers for checking results."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Each synthetic language builds its words from its own syllables.
SYLLABLES = {
    "north": ("ka", "lo", "mi", "sten", "rup", "va", "ni", "tor", "he", "ulm"),
    "south": ("za", "qué", "ño", "ri", "bel", "du", "ão", "pi", "gua", "se"),
    "east": ("ши", "ко", "ра", "ны", "зу", "ле", "вод", "та", "мь", "го"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "12 34",
    "a",
    "É",
    "\0",
    "😀 😀",
    " ",
    "x" * 70_000,
    "same",
    "same",
]


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(word_count, seed, language))


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_df("doc_id long, text string", list(enumerate(texts)))


def labels(values: Iterable[int | str | None], sql_type: str = "int") -> DataFrame:
    return make_df(f"doc_id long, label {sql_type}", list(enumerate(values)))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[column].to_pylist()


def reference_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
