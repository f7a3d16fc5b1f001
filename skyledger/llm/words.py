"""Split batches of texts into words and hash them, with numpy, inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _byte_classes(*patterns: bytes) -> bytes:
    """For each byte value, the number of the first pattern that matches it, or 0 if it separates words."""
    return bytes(
        next(
            (
                number
                for number, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# A word is a run of bytes of one class. Everything outside ASCII counts as a letter.
_ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"
_NON_SPACE = rb"[^\x20\x09-\x0D]"
NON_SPACE = _byte_classes(_NON_SPACE)
ALPHANUMERIC = _byte_classes(_ALPHANUMERIC)
WORDS_AND_PUNCTUATION = _byte_classes(_ALPHANUMERIC, _NON_SPACE)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts: those of text ``i`` are numbered from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        """The word hashes of each text in turn."""
        return (self.hashes[first:end] for first, end in pairwise(self.bounds.tolist()))

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def in_parts(self, least: int) -> tuple[TokenizedTexts, np.ndarray]:
        """Cut each text evenly into as many texts of at least ``least`` words as it fills, and number its first."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths // least, 1)
        firsts = np.cumsum(counts) - counts
        text = np.repeat(np.arange(len(counts)), counts)
        starts = (
            self.bounds[text]
            + (np.arange(len(text)) - firsts[text]) * lengths[text] // counts[text]
        )
        return replace(self, bounds=np.append(starts, self.bounds[-1])), firsts

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words are longer than ``length`` bytes, and hashes of their beginnings that no whole word has."""
        longer = np.flatnonzero(self.ends - self.starts > length)
        return longer, ~_hash_spans(
            self.data, self.starts[longer], np.full(len(longer), length)
        )

    def passage(self, first: int, end: int) -> str:
        """The stretch of text that the words from ``first`` up to ``end`` cover."""
        return self.data[self.starts[first] : self.ends[end - 1]].decode()


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, each small enough to be worked on within the processor's cache."""
    sizes = pc.binary_length(texts).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    return (
        texts[first:end] for first, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def split_words(
    texts: pa.Array, classes: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """The words of ``texts``, none of which may be null. ``fold_case`` lowers the letters A to Z."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]
    data = data.lower() if fold_case else data

    kinds = np.frombuffer(data.translate(classes), np.uint8)
    is_cut = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_cut[1:-1])
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    is_word = np.flatnonzero(kinds[cuts[:-1]])
    starts, ends = cuts[is_word], cuts[is_word + 1]
    return TokenizedTexts(
        data,
        starts,
        ends,
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _GOLDEN_RATIO + hashes[shift : shift + count]
    return splitmix64_mix(combined)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for short arrays of hashes, much faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash stretches of ``data`` eight bytes at a time. Most words need only the first step."""
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64_mix(
        eight_bytes_at[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    )

    longer = np.flatnonzero(lengths > 8)
    steps = (lengths[longer] - 1) // 8
    span = np.repeat(longer, steps)
    skipped = 8 * (
        np.arange(len(span)) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    )
    pieces = (
        eight_bytes_at[starts[span] + skipped]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    np.add.at(
        hashes, span, splitmix64_mix(pieces ^ splitmix64_mix(skipped.view(np.uint64)))
    )
    return hashes + lengths.view(np.uint64) * _GOLDEN_RATIO
