"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "shi", "mi", "no", "ra"],
    "el": ["el", "lé", "ou", "eau", "qu", "vi", "ç", "ai", "on"],
    "st": ["sch", "ung", "pf", "ö", "tz", "ber", "ein", "ach", "ge"],
}
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    a b bucket col count end kept label node pos position row score shard size slot start text_hash words
""".split()


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.08 else "") for word in words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, unusual and very long texts, a null id, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 34",
        "one",
        "nul\0 nul 😀 ÀB\xa0c\u2028d İ",
        "x" * 700_000,
        generate_text("long", 130_000),
    ]
    rows = list(enumerate(texts, first_id))
    dup_row = (first_id + 50, generate_text("twice", 60))
    dup_id = first_id + 51
    return [
        *rows,
        (None, generate_text("no id", 60)),
        dup_row,
        dup_row,
        (dup_id, generate_text("one", 60)),
        (dup_id, generate_text("other", 60)),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in "documents", "benchmark", "pages":
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))
