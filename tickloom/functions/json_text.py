"""Strict JSON parsing for untrusted input."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "~"
# The wrapper and sentinel keys are randomized so the input cannot spoof them.
_FRAME, _SEAL = (f"{prefix}_{secrets.token_hex(6)}" for prefix in ("framed", "seal"))


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload)


def _extract_single_valid_value(reading: Column) -> Column:
    # Spark skips a malformed field just as it does a type mismatch, and both populate the corrupt record
    # column ("doubtful"). Reparse only those few records without types to distinguish the two cases.
    untyped = F.from_json(
        F.concat(F.lit("["), reading["doubtful"], F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = reading["doubtful"].isNull() | (F.size(untyped) == 1)
    has_sentinel = (F.size(reading[_FRAME]) == 2) & F.get(reading[_FRAME], 1)[
        _SEAL
    ].isNotNull()
    return F.when(has_sentinel & is_well_formed, F.get(reading[_FRAME], 0))


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``, which is null unless it is exactly one valid JSON object.

    A field whose type does not match ``schema`` becomes null without affecting the other fields.
    """
    # Spark ignores anything after the first JSON value, so wrap the input to force a full parse. The sentinel
    # directly follows the value only if the input has neither added another value nor closed the wrapper early.
    wrapped = F.concat(F.lit(f'{{"{_FRAME}":['), text, F.lit(f',{{"{_SEAL}":""}}]}}'))
    is_struct = schema.startswith("struct<")
    element_schema = f"{schema[:-1]}, {_SEAL}: string>" if is_struct else schema
    parsed = F.from_json(
        wrapped,
        f"{_FRAME} array<{element_schema}>, doubtful string",
        _STRICT_JSON_OPTIONS,
    )
    # Using explode stops Catalyst from duplicating the parse in every filter that references the result.
    df = df.withColumn(
        output_col, F.explode(F.transform(F.array(parsed), _extract_single_valid_value))
    )
    return (
        df.withColumn(output_col, F.col(output_col).dropFields(_SEAL))
        if is_struct
        else df
    )


def normalize_json_values(text: Column) -> Column:
    """Replace simple string and numeric field values with ``""`` and 0, so objects of the same shape compare equal.

    Keys, types and validity are preserved: in valid JSON, a letter followed by a quote and a colon can only end a key.
    """
    strings_blanked = F.regexp_replace(text, r'([A-Za-z]":")[^"\\\x00-\x1f]++"', '$1"')
    return F.regexp_replace(
        strings_blanked,
        r'([A-Za-z]"):-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?=[,}])',
        "$1:0",
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with ``STRING_MARKER``.

    The marker distinguishes the string ``"12"`` from the number ``12`` when both are parsed as strings.
    """
    return F.regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1"')


def infer_marked_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string after ``mark_strings``."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def keep_if_json_string(value: Column, text: Column, *path: str) -> Column:
    """Return ``value``, extracted from ``text`` at ``path``, if it is a JSON string there, otherwise null.

    Only the rare values that could represent another JSON type require a second parse.
    """
    marked = F.get_json_object(
        mark_strings(text), "$" + "".join(f".{STRING_MARKER}{key}" for key in path)
    )
    return F.when(
        ~value.rlike(r'\A([-0-9{\["]|true\z|false\z)')
        | marked.startswith(STRING_MARKER),
        value,
    )
