"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from skyledger.llm.words import iter_chunks


def sanitize_text(name: str = "text") -> Column:
    """A text column as every operator reads it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Together with ``doc_id``, this names a row even where ids are null or repeated."""
    return F.xxhash64(sanitize_text())


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """The condition that joins ``docs`` to results which carry their ``doc_id`` and ``text_hash`` but no text."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        text_hash() == results["text_hash"]
    )


def integers(values: Iterable[int]) -> Column:
    """A constant array. It is sent as one string, because a literal per element makes planning slow."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def apply_text_udf(function: Callable[[pa.Array], Sequence], schema: str) -> Column:
    """A struct of the fields in ``schema``, computed from each row's whole text in Python.

    ``function`` gets a few hundred kilobytes of texts at a time and returns a sequence per field.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def of_chunk(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(function(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_chunk(chunk) for chunk in iter_chunks(texts)])

    of_batch.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(of_batch, fields)(sanitize_text())


def with_text_udf_columns(
    docs: DataFrame, function: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the fields of ``text_results`` as columns, in place of any with the same names."""
    results = apply_text_udf(function, schema)
    return docs.withColumns(
        {name: results[name] for name in StructType.fromDDL(schema).names}
    )
