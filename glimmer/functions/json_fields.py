"""Strict typing of JSON review records.

A raw line is accepted when, with surrounding ASCII white space removed, it
is exactly one JSON object.  Fields are then read by exact key name, and a
value of the wrong JSON type (a string "5.0" where a number belongs, a
number where a string belongs) becomes null for that field only.

The line is parsed once into Spark's VARIANT type (``try_parse_json``); each
field is checked with ``schema_of_variant`` and extracted with
``variant_get``.  No schema inference pass is ever run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"[ \t\n\r\f\x{0B}]"

# The declared review record: field name and target type.
REVIEW_FIELDS = (
    ("rating", "double"),
    ("title", "string"),
    ("text", "string"),
    ("images", "array<string>"),
    ("asin", "string"),
    ("parent_asin", "string"),
    ("user_id", "string"),
    ("timestamp", "timestamp_millis"),
    ("helpful_vote", "bigint"),
    ("verified_purchase", "boolean"),
)

REVIEW_COLUMNS = tuple(name for name, _ in REVIEW_FIELDS)

# Timestamps are kept in microseconds; milliseconds beyond this overflow them.
MAX_MILLIS = (2**63 - 1) // 1000

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def strip_ascii_space(c: Column) -> Column:
    return F.regexp_replace(c, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def parse_object(line: Column) -> Column:
    """VARIANT of the line if it is exactly one JSON object, else null.

    The parser stops at the end of the first value, whatever follows.  So the
    line is parsed as the first of two array elements, and the second is the
    line's own checksum: a line that ends the array early does not hold it.
    """
    body = strip_ascii_space(line)
    checksum = F.xxhash64(body)
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), checksum.cast("string"), F.lit("]")))
    first, third = (F.try_variant_get(parsed, f"$[{i}]", "variant") for i in (0, 2))
    is_object = (body.startswith("{") & (F.try_variant_get(parsed, "$[1]", "bigint") == checksum) & third.isNull()
                 & F.schema_of_variant(first).startswith("OBJECT"))
    return F.when(is_object, first)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def typed_field(v: Column, name: str, kind: str) -> Column:
    """Read one field of a parsed object with strict JSON typing."""
    path = "$." + name
    t = _json_type(v, path)
    number = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE")
    integer = t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "double":
        return F.when(number, F.try_variant_get(v, path, "double"))
    if kind == "bigint":
        return F.when(integer, F.try_variant_get(v, path, "bigint"))
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if kind == "timestamp_millis":
        millis = F.try_variant_get(v, path, "bigint")
        return F.when(integer & millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))
    if kind == "array<string>":
        elements = F.try_variant_get(v, path, "array<variant>")
        return F.when(t.startswith("ARRAY"), F.transform(
            elements, lambda e: F.when(F.schema_of_variant(e) == "STRING",
                                       F.try_variant_get(e, "$", "string"))))
    raise ValueError(f"unsupported field kind {kind!r}")


def review_fields(v: Column) -> list[Column]:
    """The declared review columns read from a parsed object."""
    return [typed_field(v, name, kind).alias(name) for name, kind in REVIEW_FIELDS]
