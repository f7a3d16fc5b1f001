"""Strict JSON parsing that returns null on malformed input instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from skyledger.functions.evaluation import evaluate_once
from skyledger.schemas import FLAG, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``, yielding null unless it is exactly one valid JSON object.

    On its own, ``from_json`` ignores trailing content and cannot distinguish an empty object from
    malformed input, so the text is wrapped in a single-element array followed by a sentinel field.
    The rare input that might close that array early must also be valid as a field value, where
    there is no enclosing array to close.
    """
    may_close_array = text.contains("]") & text.rlike(r"\}\s*\]")
    is_valid_value = F.json_object_keys(
        F.concat(F.lit('{"entry":'), text, F.lit("}"))
    ).isNotNull()
    entry = F.when(~may_close_array | is_valid_value, F.try_validate_utf8(text))
    envelope = F.concat(F.lit('{"entries":['), entry, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope,
        build_schema(entries=ArrayType(schema), closed=FLAG),
        _STRICT_JSON_OPTIONS,
    )
    entries = F.col(output_col)["entries"]
    is_closed = F.col(output_col)["closed"]
    single_entry = F.when(is_closed & (F.size(entries) == 1), entries[0])
    return df.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, single_entry
    )


def text_element(array: Column, index: int) -> Column:
    """Return a variant array element as a string, or null if it is missing or null."""
    return F.try_variant_get(array, f"$[{index}]", "string")


def number_element(array: Column, index: int) -> Column:
    """Return a variant array element as a double, or null if it is not a JSON number.

    Serialising to JSON first keeps the quotes on strings such as "12", so they fail the cast.
    """
    return F.to_json(F.try_variant_get(array, f"$[{index}]", "variant")).try_cast(
        "double"
    )
