"""Rule-based quality filtering, using only built-in Spark functions.

In addition to length and repetition counts, each document gets the importance weight of Xie et
al. (2023): the likelihood ratio of its hashed n-grams in trusted text versus the raw corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import evaluate_once
from skyledger.llm.columns import integers, sanitize_text

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MAX_BUCKETS = 2**20
# Log ratios are stored as integer multiples of this unit, so sums do not depend on the order of addition.
_LOG_RATIO_UNIT = 1e-4
_PRIOR_PER_BUCKET = 2
_POSITION_BITS = 31


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**14
) -> list[int]:
    """Compute the log probability ratio of ``trusted`` to ``docs`` for each hash bucket of unigrams and bigrams.

    Both multinomials count every n-gram of every ``text``, including duplicate rows. The trusted distribution
    is smoothed towards the raw one, so little trusted data gives ratios near 1, and none gives exactly 1.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must lie between 1 and {MAX_BUCKETS}")
    counts = docs.sparkSession.range(buckets, numPartitions=1).toDF("bucket")
    for name, corpus in ("raw", docs), ("target", trusted):
        counts = counts.join(
            _count_ngrams(corpus, buckets).toDF("bucket", name), "bucket", "left"
        )
    raw_count = F.zeroifnull("raw") + 0.5
    target_count = F.zeroifnull("target")
    prior = _PRIOR_PER_BUCKET * buckets
    raw_prob = raw_count / F.sum(raw_count).over(Window.partitionBy())
    target_prob = (target_count + prior * raw_prob) / (
        F.sum(target_count).over(Window.partitionBy()) + prior
    )
    ratios = counts.select(
        "bucket", F.round(F.log(target_prob / raw_prob) / _LOG_RATIO_UNIT).cast("int")
    )
    return [ratio for _, ratio in sorted(ratios.collect())]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[int],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.25,
) -> DataFrame:
    """Evaluate the quality rules on each row's full ``text``. Words are split on ASCII whitespace.

    Returns ``doc_id`` and
    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by any trigram that occurs more than once;
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated;
    * ``log_ratio``: the mean of ``log_ratios`` (from ``fit_log_ratios``) over the document's n-grams;
    * ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. Values at a threshold pass.

    All counts are 0 for a null or empty text. Each input row produces one result, even if it is a duplicate
    or has a null id. Other columns are ignored. Only the aggregated metrics are shuffled, one row per document.
    """
    lookup = integers(log_ratios)
    token_score = F.when(
        F.col("token").isNotNull(), lookup[F.col("unigram")] + lookup[F.col("bigram")]
    )
    log_ratio = F.coalesce(
        F.try_divide(F.sum(token_score) * _LOG_RATIO_UNIT, 2 * F.count("token")),
        F.lit(0.0),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        _extract_ngrams(
            _count_words(docs).withColumn("row", F.monotonically_increasing_id()),
            len(log_ratios),
        )
        .groupBy("row")
        .agg(
            *(F.first(name).alias(name) for name in ("doc_id", *_COUNT_COLUMNS)),
            log_ratio.alias("log_ratio"),
        )
        .drop("row")
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _tokenize(text: Column) -> Column:
    """Return all ``_WORD_PATTERN`` matches. Splitting on a space is several times faster than regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _extract_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Explode to one row per ``token`` with its unigram and bigram buckets. A text without tokens gets a null token.

    Punctuation sequences are separate tokens and case is preserved, because both are quality signals.
    """
    tokens = _tokenize(F.regexp_replace("text", r"\p{Punct}+", " $0 "))
    next_token = F.coalesce(F.get("tokens", F.col("position") + 1), F.lit(""))
    return (
        docs.withColumn("tokens", evaluate_once(tokens))
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumn("unigram", F.pmod(F.hash("token"), F.lit(buckets)))
        .withColumn("bigram", F.pmod(F.hash("token", next_token), F.lit(buckets)))
    )


def _count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    tokens = _extract_ngrams(
        docs.select(sanitize_text().alias("text")), buckets
    ).filter(F.col("token").isNotNull())
    return (
        tokens.unpivot([], ["unigram", "bigram"], "order", "bucket")
        .groupBy("bucket")
        .count()
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``_COUNT_COLUMNS`` for each document.

    Sorting trigram hashes finds candidate duplicates cheaply. The candidates are then sorted by
    their text to rule out hash collisions.
    """
    text, words = F.col("text"), F.col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_position(third_word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*get_trigram(start)[:2], third_word), _POSITION_BITS
        ).bitwiseOR(start)

    def resolve_trigram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    candidates = _filter_adjacent_duplicates(
        "hashes", lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    derived_columns = {
        "text": sanitize_text(),
        "words": _tokenize(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        "hashes": F.sort_array(
            F.transform(F.slice(words, 3, F.size(words)), pack_hash_and_position)
        ),
        "runs": F.sort_array(F.transform(candidates, resolve_trigram)),
        "starts": F.sort_array(
            _filter_adjacent_duplicates("runs", lambda entry: entry["run"])["start"]
        ),
    }
    docs = docs.select("doc_id", "text")
    for name, expr in derived_columns.items():
        docs = docs.withColumn(name, evaluate_once(expr))
    span_lengths = F.transform(
        "starts",
        lambda start, index: F.least(F.get("starts", index + 1) - start, F.lit(3)),
    )
    counts = [
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.length(text) - F.length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x),
    ]
    aliased_counts = (
        count.cast("long").alias(name)
        for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
    )
    return docs.select("doc_id", "text", F.inline(F.array(F.struct(*aliased_counts))))


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Keep the array entries whose ``key`` occurs more than once. The array must be sorted by ``key`` first."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(F.get(sorted_col, index - 1))) | (
            key(entry) == key(F.get(sorted_col, index + 1))
        )

    return F.filter(sorted_col, is_duplicate)
