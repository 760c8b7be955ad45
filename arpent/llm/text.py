"""Words and their hashes for a batch of texts inside a task, as flat numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on a chunk stays in the processor's cache. Each text is charged a little, which bounds their number too.
_CHUNK_BYTES = 1 << 19
_BYTES_PER_TEXT = 1 << 10
_WORDS_PER_BATCH = 1 << 14
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """A table for ``bytes.translate`` that turns the separators into spaces, and A-Z into a-z if asked."""
    upper, lower = (
        (ascii_uppercase.encode(), ascii_lowercase.encode())
        if lower_case
        else (b"", b"")
    )
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


WHITESPACE = b" \t\n\v\f\r"
NON_WHITESPACE = make_translation_table(WHITESPACE)
ALPHANUMERIC = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
ALPHABETIC = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about half a megabyte. Null texts become empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_TEXT
    )
    cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def fold_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lower-case in every script, and turn punctuation and symbols beyond ASCII into spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive pieces of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class TokenizedTexts:
    """The words of several texts. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.

    ``starts`` and ``ends`` point into ``data``, the translated bytes, in which text ``i`` begins at ``origins[i]``.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        parts = to_utf8_bytes(texts)
        # The trailing spaces let eight bytes be loaded from anywhere in a word.
        self.data = np.frombuffer(
            b" ".join([b"", *parts, b" " * 8]).translate(table), np.uint8
        )
        self.origins = lengths_to_offsets([len(part) + 1 for part in parts]) + 1
        edges = np.flatnonzero(np.diff(self.data != _SPACE)) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(parts)), self.counts)
        self.hashes = np.empty(len(self.starts), np.uint64)
        for first in range(0, len(self.starts), _WORDS_PER_BATCH):
            some = slice(first, first + _WORDS_PER_BATCH)
            self.hashes[some] = self._hash(
                self.starts[some], self.ends[some] - self.starts[some]
            )

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each word to 64 bits, as the sum of its scrambled eight-byte pieces."""
        pieces = (lengths + 7) >> 3
        bounds = lengths_to_offsets(pieces)
        word = np.repeat(np.arange(len(lengths)), pieces)
        done = (np.arange(len(word)) - bounds[word]) << 3
        width = np.minimum(lengths[word] - done, 8)
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = eight_bytes[starts[word] + done] << ((8 - width) << 3).view(np.uint64)
        totals = np.cumsum(
            mix64(values + (done + width).view(np.uint64) * _GOLDEN_RATIO)
        )
        return np.diff(totals[bounds[1:] - 1], prepend=np.uint64(0))

    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return self.bounds[1:][self.owners] - np.arange(len(self.owners))

    def gram_hashes(self, size: int) -> np.ndarray:
        """For each word, a hash of the ``size`` words from there on, or of fewer at the end of its text."""
        remaining = self.remaining()
        grams = self.hashes.copy()
        for step in range(1, size):
            grams *= _GOLDEN_RATIO
            grams[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(grams)

    def pair_slots(self, bits: int) -> np.ndarray:
        """For each word, the slot that it and the next have in a table of ``2 ** bits``."""
        pairs = self.hashes * _GOLDEN_RATIO + np.roll(self.hashes, -1)
        return (pairs >> np.uint64(64 - bits)).view(np.int64)

    def locate(self, starts: list[int], ends: list[int]) -> list[dict]:
        """Where ranges of words lie in their own text: by their first and last word, and in code points."""
        if not starts:
            return []
        first, last = np.array(starts), np.array(ends) - 1
        texts = self.owners[first]
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        origin, start, end = (
            at - np.searchsorted(continuations, at)
            for at in (self.origins[texts], self.starts[first], self.ends[last])
        )
        places = np.stack(
            [
                first - self.bounds[texts],
                last - self.bounds[texts],
                start - origin,
                end - origin,
            ],
            1,
        )
        return [
            dict(zip(("first_word", "last_word", "start", "end"), place))
            for place in places.tolist()
        ]
