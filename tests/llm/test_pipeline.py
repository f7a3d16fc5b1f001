"""Every stage of the corpus pipeline takes effect, and clean documents are retained."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from skyledger.llm.jobs import read_corpus_table
from skyledger.workspace import stage
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
BENCHMARK_TEXT = generate_text("item", 20)


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, ITEMS_SCHEMA, [(1, BENCHMARK_TEXT)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 100
    sources = ["web"] * 240 + ["books", "news"] * 30
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang, sources[doc_id])
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (400, rows[299][1], "st", "news"),
        (401, f"{rows[299][1]} more", "st", "news"),
    ]
    rows += [
        (402, f"{generate_text(402, 80)} {BENCHMARK_TEXT}", "ka", "books"),
        *make_edge_case_rows(),
    ]
    data_dir = write_tables(spark, tmp_path, rows)

    docs = read_corpus_table(spark, data_dir, "documents")
    removed = {}
    for name, transform in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stage(transform(spark, docs, data_dir), name)
        removed[name] = Counter(input_docs.select("doc_id").collect()) - Counter(
            docs.select("doc_id").collect()
        )
        removed[name] = {row.doc_id for row in removed[name]}
        assert docs.dtypes == input_docs.dtypes or name == "sharding"

    assert {9000, 9001, 9002, 9003} <= removed["language_id"] <= set(range(9000, 9007))
    assert removed["near_dedup"] == {400, 401, 9050}
    assert removed["decontamination"] == {402}
    # Web is 3.1 times the mean source size of 77 documents, so it is capped at sqrt(3.1) * mean: 34 blocks of 4.
    # It also gets the first two slots of the next cycle, before the books source is exhausted at the third slot.
    assert len(removed["mixing"]) == 240 - (34 + 2) * 4 and max(removed["mixing"]) < 240
    assert (
        not removed["sharding"]
        and docs.filter("shard BETWEEN 0 AND 255").count() == docs.count()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result.count() == 0 and dict(result.dtypes)["shard"] == "int"
