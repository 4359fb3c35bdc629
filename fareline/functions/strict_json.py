"""Strict validation and parsing of strings that must contain exactly one JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schemas import Columns, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomize the field name to prevent accidental or malicious collisions with the input.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def is_json_object(text: Column) -> Column:
    """Return whether the text is one complete JSON object with no trailing content. Never null.

    Spark's parser ignores everything after the first value. To detect trailing content, wrap the
    text in an array, append a sentinel and check that the sentinel parses as the second element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )
    expected_payload, expected_sentinel = (
        F.struct(F.lit(flag).cast("boolean").alias(_END_SENTINEL))
        for flag in (None, True)
    )
    return elements.eqNullSafe(F.array(expected_payload, expected_sentinel))


def parse_json_object(text: Column, schema: Columns) -> Column:
    """Parse a JSON object into a struct with the given schema; return null for any other input.

    Missing fields and fields with a type mismatch become null without affecting the other fields.
    """
    return F.when(
        is_json_object(text), F.from_json(text, to_ddl(schema), _STRICT_JSON_OPTIONS)
    )
