"""Typed fields from JSON text, with strict JSON types per field.

A payload is parsed once into a VARIANT. It counts as a record only when it
is one JSON object. Each field is then taken only when its JSON type fits
its kind: ``string`` fields need JSON strings, ``int`` fields JSON integers,
``number`` fields any JSON number, and ``time`` fields an ISO 8601 string
(UTC without offset, whatever the session time zone) or an integer of epoch
seconds. Any other type, a
missing field or JSON null gives null for that field alone.

``typed_records`` parses in one projection, reads each field's variant and
type name in the next, and builds the typed row inside a generator. Filters
written on the typed columns stay above the generator, so the optimizer
cannot copy the parse into every predicate: each payload is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import iso_to_utc, seconds_to_utc

# Variant type names of JSON numbers written without fraction or exponent.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# The eight reading fields and their JSON kinds.
READING_FIELDS = {
    "sensor_id": "string",
    "road_type": "string",
    "zone": "string",
    "road_id": "string",
    "vehicle_count": "int",
    "average_speed": "number",
    "occupancy_rate": "number",
    "event_time": "time",
}


def parse_variant(text: Column) -> Column:
    """The payload as a VARIANT, null when it is not valid JSON."""
    # The parser stops at the end of the first value; an end mark, the text's own hash, shows whether more text follows it.
    mark = F.xxhash64(text).cast("string")
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = (F.try_variant_get(marked, "$[1]", "string") == mark) & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(marked, "$[0]", "variant"))


def keep_last_of_repeated_names(df: DataFrame) -> DataFrame:
    """Have the session take the last value of a name that an object repeats, as JSON readers do, instead of rejecting the object."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def variant_type(v: Column) -> Column:
    """Variant type name, e.g. STRING, BIGINT, DECIMAL(3,1), OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def json_type_of(type_name: Column) -> Column:
    """JSON type from a variant type name: string, integer, fraction, boolean, null, object or array.

    ``integer`` is a number written without fraction or exponent. Integers too
    large for 64 bits come back as DECIMAL(p,0) with p above 18.
    """
    t = type_name
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t.isin(_INTEGER_TYPES), "integer")
        .when(t.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "fraction")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def json_type(v: Column) -> Column:
    """JSON type of a variant value."""
    return json_type_of(variant_type(v))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def _typed(value: Column, type_name: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(type_name == "STRING", F.variant_get(value, "$", "string"))
    if kind == "int":
        return F.when(type_name.isin(_INTEGER_TYPES), F.try_variant_get(value, "$", "int"))
    if kind == "number":
        return F.when(json_type_of(type_name).isin("integer", "fraction"), F.try_variant_get(value, "$", "double"))
    if kind == "time":
        return (
            F.when(type_name == "STRING", iso_to_utc(F.variant_get(value, "$", "string")))
            .when(type_name.isin(_INTEGER_TYPES), seconds_to_utc(F.try_variant_get(value, "$", "long")))
        )
    raise ValueError(f"unknown field kind {kind!r}")


_KIND_TYPES = {"string": "string", "int": "int", "number": "double", "time": "timestamp"}


def typed_records(
    df: DataFrame,
    text: Column,
    fields: dict[str, str],
    keep: list[str],
    non_objects: str = "drop",
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Parse ``text`` once and return ``keep`` columns plus one typed column per field.

    ``fields`` maps output names to kinds; ``paths`` optionally maps an output
    name to the JSON field it reads (default: the same name). Payloads that are
    not JSON objects are dropped (``non_objects="drop"``) or give a row of
    nulls (``"nulls"``).
    """
    paths = paths or {}
    # A parsed document whose text opens with a brace is an object; testing the
    # prefix avoids walking a large object just to learn its type.
    parsed = keep_last_of_repeated_names(df).select(*keep, parse_variant(text).alias("_v"), text.rlike(r"^\s*\{").alias("_brace"))
    obj = F.col("_v").isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    located = parsed.select(
        *keep,
        obj.alias("_obj"),
        *[F.variant_get(F.col("_v"), f"$.{paths.get(n, n)}", "variant").alias(f"_fv_{n}") for n in fields],
    )
    typed = located.select(
        *keep, "_obj", *[c for n in fields for c in (F.col(f"_fv_{n}"), variant_type(F.col(f"_fv_{n}")).alias(f"_ft_{n}"))]
    )
    record = F.struct(*[_typed(F.col(f"_fv_{n}"), F.col(f"_ft_{n}"), k).alias(n) for n, k in fields.items()])
    if non_objects == "drop":
        rows = F.when(F.col("_obj"), F.array(record))
    elif non_objects == "nulls":
        empty = F.struct(*[F.lit(None).cast(_KIND_TYPES[k]).alias(n) for n, k in fields.items()])
        rows = F.array(F.when(F.col("_obj"), record).otherwise(empty))
    else:
        raise ValueError("non_objects must be 'drop' or 'nulls'")
    return typed.select(*keep, F.inline(rows))
