"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Benchmark items are split into sliding windows, each represented as a set of (shingle, offset) pairs.
A document span missing at most ``m`` of those shingles must contain one of any ``m + 1``, so the join
only needs the window's prefix: its ``m + 1`` shingles with the lowest corpus frequency.

The corpus is scanned twice and never shuffled. The first scan emits only benchmark shingle counts,
and the second emits only the context around prefix shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import evaluate_once
from skyledger.llm.bloom import BloomFilter, build_bloom_filter
from skyledger.llm.columns import (
    document_join_condition,
    text_hash,
    sanitize_text,
    with_text_udf_columns,
)
from skyledger.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    iter_chunks,
    shingles,
    split_words,
)
from skyledger.operators.skew import broadcast_if_small, lookup_join
from skyledger.workspace import stage

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WINDOWS_SCHEMA = (
    "windows array<struct<passage string, width int, shingles array<long>>>"
)
_PROBES_SCHEMA = "n_words long, probes array<struct<shingle long, position int, lead int, passage string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Compute the word overlap between each row of ``docs`` and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of the same length if at least a ``min_containment`` fraction of its shingles appear
    at the same offsets; 1 requires an exact match. Matches are verified on words, not on hashes.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match), ``spans``
    (those words as zero-based, half-open ``start``, ``end`` ranges) and the sorted ``item_ids``.

    Null and empty texts on either side have no words and never match. Long texts are not truncated.
    Each document row gets its own result, including duplicates and rows with a null id. Duplicate items
    count once; an item with a null id produces hits but is not listed. Other columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "windows and shingles need at least one word, and containment must lie in (0, 1]"
        )
    windows = stage(
        _distinct_windows(benchmark, window_words, shingle_words, min_containment),
        "windows",
    )
    # An item shorter than a shingle becomes one narrower shingle, so there are at most `shingle_words` widths.
    reaches = dict(
        windows.groupBy("width").agg(F.max(F.size("shingles") - 1)).collect()
    )
    prefixes = stage(_select_prefix_shingles(docs, windows, reaches), "prefixes")

    probe_fn = partial(
        _build_probes, build_bloom_filter(prefixes.select("shingle")), reaches
    )
    doc_probes = with_text_udf_columns(
        docs.select("doc_id", "text"), probe_fn, _PROBES_SCHEMA
    )
    id_columns = [
        "doc_id",
        text_hash().alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ]
    doc_probes = stage(doc_probes.select(*id_columns, "n_words", "probes"), "probes")

    hits = _find_occurrences(doc_probes, prefixes).groupBy("row")
    hits = hits.agg(
        _collect_sorted_union("positions").alias("positions"),
        _collect_sorted_union("item_ids").alias("item_ids"),
    )
    joined = doc_probes.join(hits, "row", "left").withColumn(
        "hit", evaluate_once(F.coalesce("positions", F.array()))
    )
    return joined.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        _positions_to_ranges(F.col("hit")).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` reports no hits."""
    contaminated = find_contamination(docs, benchmark, **options).filter(
        F.col("n_hit") > 0
    )
    contaminated = stage(
        contaminated.select("doc_id", "text_hash").distinct(), "contaminated"
    )
    return docs.join(
        broadcast_if_small(contaminated),
        document_join_condition(docs, contaminated),
        "left_anti",
    )


def _tokenize(column_name: str) -> Column:
    return F.regexp_extract_all(column_name, F.lit(_WORD_PATTERN), 0)


def _collect_sorted_union(column_name: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column_name))))


def _positions_to_ranges(positions: Column) -> Column:
    run_starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _distinct_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Deduplicate windows by ``words``, so a phrase shared by many items is joined and verified only once."""
    items = benchmark.select("item_id", "text")
    item_windows = with_text_udf_columns(
        items, partial(_extract_windows, window_words, shingle_words), _WINDOWS_SCHEMA
    )
    return (
        item_windows.select("item_id", F.inline("windows"))
        .groupBy(_tokenize("passage").alias("words"), "width", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("needed", F.ceil(F.size("shingles") * min_containment - 1e-9))
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, reaches: Mapping[int, int]
) -> DataFrame:
    """Select just enough of each window's rarest shingles to guarantee that every match contains one."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(
        _count_shingles, build_bloom_filter(window_shingles.select("shingle")), reaches
    )
    counts = docs.select(sanitize_text()).mapInArrow(
        count_fn, "shingle long, count long"
    )
    counts = stage(
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency")), "frequencies"
    )
    by_frequency = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        lookup_join(window_shingles, counts, ["shingle"], spread_by="words", how="left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.size("shingles") - F.col("needed") + 1)
        .select("shingle", "offset", "words", "width", "needed", "item_ids")
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, keep windows within the document bounds, and verify them by comparing words."""
    probes = doc_probes.select("row", "n_words", F.inline("probes"))
    row_weight = F.size("item_ids") + F.octet_length(F.array_join("words", " ")) / 16
    candidates = lookup_join(
        probes, prefixes, ["shingle"], spread_by="row", entries=row_weight
    )

    length = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = candidates.filter(
        (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
    )
    span_words = F.slice(
        _tokenize("passage"),
        F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1,
        length,
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), length - F.col("width") + 1),
        lambda pos: F.slice("stretch", pos, "width") == F.slice("words", pos, "width"),
    )
    return (
        in_bounds.withColumn("stretch", evaluate_once(span_words))
        .filter(F.size(matching_positions) >= F.col("needed"))
        .select(
            "row", F.sequence(start, start + length - 1).alias("positions"), "item_ids"
        )
    )


def _extract_windows(
    window_words: int, shingle_words: int, texts: pa.Array
) -> list[list[list[tuple]]]:
    words = split_words(texts, ALPHANUMERIC)
    item_windows = []
    for text_start, hashes in zip(words.bounds, words.by_text()):
        length = min(window_words, len(hashes))
        width = min(shingle_words, length)
        shingle_hashes = shingles(hashes, width).view(np.int64)
        starts = range(len(hashes) - length + 1 if length else 0)
        passages = [
            words.passage(text_start + pos, text_start + pos + length) for pos in starts
        ]
        item_windows.append(
            [
                (passages[pos], width, shingle_hashes[pos : pos + length - width + 1])
                for pos in starts
            ]
        )
    return [item_windows]


def _find_candidate_shingles(
    members: BloomFilter, words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, start positions and text indices of ``width``-word shingles that pass the Bloom filter."""
    hashes = shingles(words.hashes, width).view(np.int64)
    positions = members.find(hashes)
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    in_bounds = positions + width <= words.bounds[text_indices + 1]
    return hashes[positions[in_bounds]], positions[in_bounds], text_indices[in_bounds]


def _count_shingles(
    members: BloomFilter, reaches: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized_chunks = (
            split_words(chunk, ALPHANUMERIC) for chunk in iter_chunks(batch.column(0))
        )
        hashes = [
            _find_candidate_shingles(members, words, width)[0]
            for words in tokenized_chunks
            for width in reaches
        ]
        if hashes:
            yield pa.record_batch(
                list(np.unique(np.concatenate(hashes), return_counts=True)),
                ["shingle", "count"],
            )


def _build_probes(
    prefixes: BloomFilter, reaches: Mapping[int, int], texts: pa.Array
) -> tuple[np.ndarray, list[list[tuple]]]:
    """Return each text's word count and candidate prefix shingles, with enough context for any enclosing window."""
    words = split_words(texts, ALPHANUMERIC)
    probes = [[] for _ in range(len(texts))]
    bounds = words.bounds.tolist()
    for width, max_offset in reaches.items():
        for shingle, pos, text_idx in zip(
            *(
                array.tolist()
                for array in _find_candidate_shingles(prefixes, words, width)
            )
        ):
            start = max(pos - max_offset, bounds[text_idx])
            end = min(pos + width + max_offset, bounds[text_idx + 1])
            probes[text_idx].append(
                (
                    shingle,
                    pos - bounds[text_idx],
                    pos - start,
                    words.passage(start, end),
                )
            )
    return np.diff(words.bounds), probes
