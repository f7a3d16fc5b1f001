"""Batch jobs that run each operator over its full input table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that can be expressed
in plain SQL are followed by a constant holding the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    credentials,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
    warc,
)
from skyledger.operators.skew import broadcast_if_small
from skyledger.sources.tables import table_path
from skyledger.workspace import make_unique_path

SHARDS = range(256)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH words AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), ahead AS (
    SELECT id, is_item, first,
           list(word) OVER (PARTITION BY id, is_item ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT id, is_item, unnest(w) AS word, generate_subscripts(w, 1) AS first FROM words)
), windows AS (
    SELECT id AS item_id, len(ten) AS n, ten AS run FROM ahead WHERE is_item AND (len(ten) = 10 OR first = 1)
), runs AS (
    SELECT id, first, n, ten[:n] AS run FROM ahead, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + n)) AS word FROM runs JOIN windows USING (n, run))
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of standalone secrets, plus all spans, including weak (linked) ones."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_credentials(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in ``work_dir``, deduplicating payloads, and read back the record metadata."""
    archive_dir = work_dir or make_unique_path(spark, "web-archive")
    index = warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(index, archive_dir, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a temperature-weighted mixture that downweights dominant sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mixture(docs, mixing.compute_temperature_weights(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled high quality, holding out one fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _predictions_from_scores(
        quality_model.score_quality(docs, model), threshold=0.3
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality rule counts and results, using documents labelled high quality as the reference."""
    docs = read_corpus_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    reference_docs = docs.join(
        broadcast_if_small(high_quality_ids), "doc_id", "left_semi"
    )
    results = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(docs, reference_docs)
    )
    return results.select(
        *(name for name in results.columns if name != "log_ratio"), "log_ratio"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, shingle_words=4).drop("text_hash")


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), ahead AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS first FROM words)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, array_to_string(four, ' ') AS shingle FROM ahead WHERE len(four) = 4 OR first = 1)
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, n FROM members) USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled toxic, holding out one fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _predictions_from_scores(toxicity.score_toxicity(docs, model), threshold=0.5)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 256 shards."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document, holding out one third of the language labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(0, folds=5)).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _predictions_from_scores(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _in_fold(0, folds=5).alias("held_out"), "score", predicted
    )
