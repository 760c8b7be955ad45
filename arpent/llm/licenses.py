"""Licence notice detection using a word-level generalised suffix automaton built from all templates.

Each text is streamed through the automaton to compute its matching statistics. Sufficiently long matches are
chained in template order, and a chain that covers enough of its template is reported as a finding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.llm.frames import with_text_results
from arpent.llm.license_templates import TEMPLATES, Template
from arpent.llm.suffix_automaton import ROOT, SuffixAutomaton
from arpent.llm.text import ALPHANUMERIC, TokenizedTexts

_SCHEMA = """n_words long, licenses array<struct<
    label: string, phrase: boolean, coverage: double, first_word: long, last_word: long, start: long, end: long>>"""
_PAIR_BITS = 20


class _TemplateMatch(NamedTuple):
    """A word span ``start`` to ``end`` that matches a template. Adding ``shift`` gives its template position."""

    start: int
    end: int
    shift: int


class _MatchChain(NamedTuple):
    covered: int
    start: int
    last: _TemplateMatch


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 5,
    max_gap: int = 12,
    min_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words`` and ``licenses``, an array of findings ordered by first word.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must have at
    least ``min_match`` words or span a whole template, and each gap in a chain is at most ``max_gap`` words. A
    finding has its template's ``label`` and ``phrase``, the fraction of template words matched (``coverage``),
    zero-based ``first_word`` and ``last_word`` indices, and ``start`` and exclusive ``end`` offsets in code points.

    Every occurrence of a phrase is reported. When chains for one notice overlap, the highest coverage wins, with
    ties going to the earliest. Null or empty texts have no words and no findings. Each row is scanned
    independently, including duplicates.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return with_text_results(docs, text_column, scanner.scan, _SCHEMA)


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if min_match < 2 or (words.counts < 2).any():
            raise ValueError("Templates and matches need at least two words.")
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._sizes = words.counts.tolist()
        self._needed = [
            size if t.phrase else min(size, min_match)
            for t, size in zip(templates, self._sizes)
        ]
        self._automaton = SuffixAutomaton(
            words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)
        )
        self._ends: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
        self._known_pairs = np.zeros(1 << _PAIR_BITS, bool)
        self._known_pairs[words.pair_slots(_PAIR_BITS)] = True

    def scan(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        spans = [
            (start, template_id, end, covered)
            for (_, template_id), matches in self._long_matches(words).items()
            for start, end, covered in self._covered_spans(template_id, matches)
        ]
        findings: list[list[dict]] = [[] for _ in range(len(texts))]
        spans.sort()
        locations = words.locate(
            [start for start, *_ in spans], [end for _, _, end, _ in spans]
        )
        for (start, template_id, _, covered), location in zip(spans, locations):
            template = self._templates[template_id]
            coverage = covered / self._sizes[template_id]
            findings[words.owners[start]].append(
                {
                    "label": template.label,
                    "phrase": template.phrase,
                    "coverage": coverage,
                    **location,
                }
            )
        return {"n_words": words.counts, "licenses": findings}

    def _long_matches(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], list[_TemplateMatch]]:
        """Return all maximal matches that meet the minimum length, grouped by text and template."""
        # A match cannot span a bigram that appears in no template. Skip the words between two such breaks and
        # insert a sentinel token that resets the automaton.
        is_known_bigram = self._known_pairs[words.pair_slots(_PAIR_BITS)] & (
            words.remaining() > 1
        )
        positions = np.flatnonzero(is_known_bigram | np.roll(is_known_bigram, 1))
        breaks = np.flatnonzero(~is_known_bigram[positions]) + 1
        tokens = np.insert(words.hashes[positions], breaks, 0)
        ends = np.insert(positions + 1, breaks, 0)

        automaton = self._automaton
        min_length = min(self._needed, default=2)
        match_ends = {}
        for end, (state, length) in zip(
            ends.tolist(), automaton.matching_statistics(tokens.tolist())
        ):
            child_state = ROOT
            while length >= min_length:
                for template_id, template_end in self._new_ends(
                    state, child_state, length
                ):
                    match_ends[template_id, end - length, template_end - end] = end
                state, child_state = automaton.links[state], state
                length = automaton.lengths[state]
        matches = defaultdict(list)
        for (template_id, start, shift), end in match_ends.items():
            matches[words.owners[start], template_id].append(
                _TemplateMatch(start, end, shift)
            )
        return matches

    def _new_ends(
        self, state: int, child_state: int, length: int
    ) -> list[tuple[int, int]]:
        """Return the template end positions of qualifying matches of exactly ``length`` words. Results are cached."""
        if (key := (state, child_state, length)) not in self._ends:
            positions = set(self._automaton.ends[state]).difference(
                self._automaton.ends[child_state] if child_state else ()
            )
            self._ends[key] = [
                position
                for position in positions
                if length >= self._needed[position[0]]
            ]
        return self._ends[key]

    def _covered_spans(
        self, template_id: int, matches: list[_TemplateMatch]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and covered word count of each finding for a template in one text."""
        if self._templates[template_id].phrase:
            yield from (
                (match.start, match.end, match.end - match.start) for match in matches
            )
            return
        offset = min(match.start for match in matches)
        is_reported = np.zeros(max(match.end for match in matches) - offset, bool)
        for covered, start, last in sorted(
            self._chains(matches), key=lambda chain: (-chain.covered, chain.start)
        ):
            span = is_reported[start - offset : last.end - offset]
            if (
                covered >= self._min_coverage * self._sizes[template_id]
                and not span.any()
            ):
                span[:] = True
                yield start, last.end, covered

    def _chains(self, matches: list[_TemplateMatch]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: (match.end, match)):
            best = _MatchChain(match.end - match.start, match.start, match)
            for covered, start, last in reversed(chains):
                text_gap = match.start - last.end
                if text_gap > self._max_gap:
                    break
                template_gap = text_gap + match.shift - last.shift
                added_words = match.end - match.start + min(text_gap, template_gap, 0)
                if (
                    template_gap <= self._max_gap
                    and added_words > 0
                    and covered + added_words > best.covered
                ):
                    best = _MatchChain(covered + added_words, start, match)
            chains.append(best)
        return chains
