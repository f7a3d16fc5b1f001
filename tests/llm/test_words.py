"""The NumPy word tokenizer matches a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.bloom import build_bloom_filter
from skyledger.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    iter_chunks,
    splitmix64_mix,
    shingles,
    split_words,
)
from tests.llm.corpus import ASCII_LOWER

TOKEN_PATTERNS = {
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    NON_SPACE: r"[^\x20\x09-\x0D]+",
}
TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "é", "É", "\0", " ", "\n", "-", "😀", "abcdefgh", "ijklmnop"]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENT_STRATEGY, max_size=12).map("".join), max_size=8),
    st.sampled_from(list(TOKEN_PATTERNS)),
)
def test_hashes_are_equal_iff_words_are_equal(texts, char_classes):
    words = split_words(pa.array(["sliced off", *texts])[1:], char_classes)
    expected = [
        re.findall(TOKEN_PATTERNS[char_classes], text.translate(ASCII_LOWER))
        for text in texts
    ]
    tokens = [words.passage(i, i + 1) for i in range(len(words.hashes))]
    assert [len(hashes) for hashes in words.by_text()] == [
        len(matches) for matches in expected
    ]
    assert tokens == [word for matches in expected for word in matches]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), max_size=6), st.integers(1, 12))
def test_parts_are_balanced_and_cover_every_word(lengths, min_words):
    words = split_words(
        pa.array(["a " * length for length in lengths], pa.string()), NON_SPACE
    )
    parts, first_part_indices = words.in_parts(min_words)
    for length, sizes in zip(
        lengths, np.split(np.diff(parts.bounds), first_part_indices)[1:], strict=True
    ):
        assert sizes.sum() == length and np.ptp(sizes) <= 1
        assert min(min_words, length) <= sizes.min() and sizes.max() < 2 * min_words


def test_shingle_hashes_depend_on_word_order():
    hashes = shingles(split_words(pa.array(["a b a b b"]), NON_SPACE).hashes, 2)
    assert hashes[0] == hashes[2] and len(set(hashes)) == 3


def test_chunking_keeps_each_text_intact():
    texts = ["a" * 300_000, "", "b" * 2_000_000, "c", "d" * 300_000]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = splitmix64_mix(np.arange(100_000, dtype=np.uint64)).view(np.int64)
    match_indices = build_bloom_filter(
        spark.createDataFrame(pa.table({"hash": hashes[:500]}))
    ).find(hashes)
    assert list(match_indices[:500]) == list(range(500)) and len(match_indices) < 510
