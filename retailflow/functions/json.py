"""Promotion JSON: lenient decoding, strict validation and re-encoding.

A promotion record's value is JSON text such as ``{"promotionCode":"sale10"}``.

* Lenient decoding accepts any JSON object: unknown fields are ignored, a
  repeated field keeps its last occurrence and a number or boolean code is
  read as its JSON text.  An object or array as the code does not decode.
* Strict validation also rejects any top-level field other than the code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_FIELD = "promotionCode"

_STRICT = {"allowSingleQuotes": "false"}

# Variant type names of a code that can be read as text.
_OBJECT_OR_ARRAY = ("OBJECT", "ARRAY")


def _code_type(value: Column) -> Column:
    typed = F.from_json(value, f"{CODE_FIELD} VARIANT")
    return F.schema_of_variant(typed[CODE_FIELD])


def is_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object.

    Parsers stop after the first value, so the text is also parsed as a field
    and as a list's only element: what follows the object then breaks one or both.
    """
    field = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v STRING", _STRICT)["v"]
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "ARRAY<STRING>", _STRICT)
    return (F.json_object_keys(value).isNotNull() & field.isNotNull()
            & F.coalesce(F.size(element) == 1, F.lit(False)))


def code_is_scalar(value: Column) -> Column:
    """True unless the code is a JSON object or array."""
    kind = _code_type(value)
    # An object that repeats a field has no variant type; a map still reads it.
    nested = [F.from_json(value, f"{CODE_FIELD} {t}")[CODE_FIELD].isNotNull()
              for t in ("MAP<STRING,STRING>", "ARRAY<STRING>")]
    return F.when(kind.isNull(), ~(nested[0] | nested[1])).otherwise(
        ~F.split(kind, "<")[0].isin(*_OBJECT_OR_ARRAY))


def decodes(value: Column) -> Column:
    """True when lenient decoding of the value succeeds."""
    return F.coalesce(is_json_object(value) & code_is_scalar(value), F.lit(False))


# The last occurrence of the code written as a JSON number, digits as written.
_NUMBER_CODE = f'(?s).*"{CODE_FIELD}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'


def code_text(value: Column) -> Column:
    """The promotion code as text (null when null or absent).

    A number keeps the digits it was written with (``1.50`` stays ``1.50``):
    the parsed text of a fractional number is normalised, so its raw text is
    taken instead whenever it denotes the same value.
    """
    parsed = F.from_json(value, f"{CODE_FIELD} STRING")[CODE_FIELD]
    kind = F.split(_code_type(value), "\\(")[0]
    raw = F.regexp_extract(value, _NUMBER_CODE, 1)
    same_number = raw.try_cast("double") == parsed.try_cast("double")
    fractional = kind.isin("DECIMAL", "DOUBLE", "FLOAT")
    return F.when(fractional & (raw != "") & F.coalesce(same_number, F.lit(False)), raw) \
        .otherwise(parsed)


def encode_code(code: Column) -> Column:
    """Compact ``{"promotionCode":...}`` JSON; a null code is written as null."""
    return F.to_json(F.struct(code.alias(CODE_FIELD)), {"ignoreNullFields": "false"})


def strict_failure(value: Column) -> Column:
    """Why strict decoding fails: 'malformed', 'unknown_field', or null when it passes."""
    keys = F.json_object_keys(value)
    unknown = F.exists(keys, lambda k: k != F.lit(CODE_FIELD))
    return (F.when(~decodes(value), F.lit("malformed"))
            .when(unknown, F.lit("unknown_field")))
