"""Strict JSON decoding as column expressions (all JVM-side).

Spark's JSON readers are lenient: ``from_json`` turns numbers into strings,
accepts single quotes and fills missing fields with null, and ``parse_json``
stops at the end of the first value and ignores whatever follows.  A record is
accepted here only when its text, apart from surrounding JSON white space, is
exactly one JSON object without repeated names, and each required field has the
required JSON type.

* ``try_parse_json`` rejects malformed text, single quotes, raw control
  characters and repeated names (at any depth).
* Trailing text is caught by wrapping the value in an array twice: the text is a
  single value exactly when ``[value]`` has one element and ``[value,0]`` has
  two.  Trailing text must start with ``,`` (which breaks the first count) or
  ``]`` (which breaks the second); anything else makes the array malformed.
  Most records need neither count: where the only ``}`` of a text is its last
  character, the object that starts it ends there.  Without a ``]`` the second
  count is enough.
* ``schema_of_variant`` of a field gives its JSON type without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\n\r"


def single_json_value(value: Column) -> Column:
    """True when ``value`` holds exactly one JSON value and nothing after it."""
    one = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.coalesce(one & two, F.lit(False))


def ends_with_object(value: Column) -> Column:
    """True when nothing follows the object that ``value`` starts with.

    Only for texts that start with a well-formed object.
    """
    two = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return (F.when(F.instr(value, "}") == F.char_length(value), F.lit(True))
            .when(F.instr(value, "]") == 0, F.coalesce(two, F.lit(False)))
            .otherwise(single_json_value(value)))


def with_object(df: DataFrame, value: str = "value", name: str = "_obj") -> DataFrame:
    """Add column ``name``: the value parsed as a variant when it is strictly one
    JSON object, else null.

    The parse sits in its own projection and is referenced twice, so the
    optimizer keeps it as one evaluation per row instead of inlining it.
    """
    parsed = df.withColumn("_parsed", F.try_parse_json(F.col(value)))
    starts_as_object = F.col(value).startswith("{") | F.ltrim(F.col(value), F.lit(JSON_WHITESPACE)).startswith("{")
    ok = F.coalesce(F.col("_parsed").isNotNull() & starts_as_object & ends_with_object(F.col(value)), F.lit(False))
    return parsed.withColumn(name, F.when(ok, F.col("_parsed"))).drop("_parsed")


def with_fields(df: DataFrame, obj: str, names: dict[str, str]) -> DataFrame:
    """Add one variant column per field: ``names`` maps JSON field to column name."""
    return df.select("*", *[F.try_variant_get(F.col(obj), _path(field), "variant").alias(col)
                            for field, col in names.items()])


def is_string(field: Column) -> Column:
    return F.schema_of_variant(field) == "STRING"


def as_string(field: Column) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(is_string(field), F.variant_get(field, "$", "string"))


def as_integer(field: Column) -> Column:
    """The field when it is a JSON integer (no fraction or exponent) within 64 bits."""
    return F.when(F.schema_of_variant(field) == "BIGINT", F.variant_get(field, "$", "bigint"))


def as_number(field: Column) -> Column:
    """The field as a double when it is any JSON number, else null."""
    t = F.schema_of_variant(field)
    is_number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(field, "$", "double"))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"
