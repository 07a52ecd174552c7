"""Validation and ingestion of uploaded JSON sales records.

Each upload line holds one JSON record: envelope fields plus the payload under a namespace
object.  The record is parsed once into Spark's VARIANT type, every declared field is
type-checked against the JSON value it holds (a JSON integer, number, string or boolean),
and the typed values are read from the same VARIANT.  All of it is built-in expressions:
no Python runs per record.  Only ``field_types``, which walks objects of any depth, parses
records in Python, in Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMESPACE = "_tenant"

# Declared payload of a retail sales record: field name -> JSON kind.
PAYLOAD_KINDS = {
    "date": "string",
    "store": "integer",
    "storeType": "string",
    "weeklySales": "number",
    "storeSize": "integer",
    "temperature": "number",
    "regionalFuelPrice": "number",
    "markdown": "number",
    "cpi": "number",
    "unemployment": "number",
    "isHoliday": "boolean",
}
REQUIRED_PAYLOAD = ("store", "date")
_SPARK_TYPE = {"string": T.StringType(), "integer": T.LongType(), "number": T.DoubleType(), "boolean": T.BooleanType()}

# The declared record: envelope plus payload struct.
RECORD_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField(NAMESPACE, T.StructType([T.StructField(k, _SPARK_TYPE[v]) for k, v in PAYLOAD_KINDS.items()])),
])

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"


def _kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path``: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID (JSON null) or SQL null when the field is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is(kind: Column, json_kind: str, value: Column | None = None) -> Column:
    if json_kind == "string":
        return kind == "STRING"
    if json_kind == "integer":
        return kind == "BIGINT"
    if json_kind == "boolean":
        return kind == "BOOLEAN"
    if json_kind == "number":
        nan_text = (kind == "STRING") & (value == F.lit("NaN")) if value is not None else F.lit(False)
        return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL") | nan_text
    raise ValueError(json_kind)


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def parse_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without an offset is taken as UTC."""
    iso = F.regexp_like(text, F.lit(_ISO_TIME))
    zoned = F.when(F.regexp_like(text, F.lit(r"(Z|[+-]\d{2}:?\d{2})$")), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(iso, F.try_to_timestamp(F.regexp_replace(zoned, " ", "T")))


def validate_bodies(df: DataFrame, body: str = "body", ns: str = NAMESPACE) -> DataFrame:
    """Add ``reason`` (null when valid) and the typed record fields parsed from ``body``.

    A body is valid when it is one JSON object with a string ``_id``, ISO ``timestamp``
    text, and a ``ns`` object whose required fields have their declared kind and whose other
    declared fields are absent, null or of their kind (the text ``NaN`` counts as a number).
    Unknown fields are ignored.
    """
    v = F.try_parse_json(F.col(body))
    pv = f"$.{ns}"
    # The parser stops after the first value; inside brackets and braces, text after it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"body":'), F.col(body), F.lit("}"))
    ).isNotNull()
    checks = [
        (v.isNull() | ~F.coalesce(alone, F.lit(False)) | ~_kind(v, "$").startswith("OBJECT"), "not a JSON object"),
        (_kind(v, "$._id") != "STRING", "_id is not a string"),
    ]
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    checks.append(((_kind(v, "$.timestamp") != "STRING") | parse_time(ts_text).isNull(), "timestamp is not ISO text"))
    checks.append((~F.coalesce(_kind(v, pv), F.lit("")).startswith("OBJECT"), f"{ns} is not an object"))
    for name, json_kind in PAYLOAD_KINDS.items():
        path = f"{pv}.{name}"
        kind = _kind(v, path)
        text = F.try_variant_get(v, path, "string") if json_kind == "number" else None
        ok = _is(kind, json_kind, text)
        if name in REQUIRED_PAYLOAD:
            checks.append((~F.coalesce(ok, F.lit(False)), f"{name} missing or not {json_kind}"))
        else:
            checks.append((~(_absent(kind) | F.coalesce(ok, F.lit(False))), f"{name} is not {json_kind}"))
    reason = F.lit(None).cast("string")
    for bad, why in reversed(checks):
        reason = F.when(F.coalesce(bad, F.lit(True)), F.lit(why)).otherwise(reason)
    values = {
        "_id": F.try_variant_get(v, "$._id", "string"),
        "eventType": F.try_variant_get(v, "$.eventType", "string"),
        "timestamp": parse_time(ts_text),
    }
    for name, json_kind in PAYLOAD_KINDS.items():
        values[name] = F.try_variant_get(v, f"{pv}.{name}", _SPARK_TYPE[json_kind].simpleString())
    return df.withColumn("reason", reason).withColumns(values)


def nest_payload(df: DataFrame, ns: str = NAMESPACE) -> DataFrame:
    """Flat validated columns to the declared record layout (payload under ``ns``)."""
    return df.select(
        *[c for c in df.columns if c not in RECORD_SCHEMA.names and c not in PAYLOAD_KINDS],
        "_id", "eventType", "timestamp", F.struct(*[F.col(k) for k in PAYLOAD_KINDS]).alias(ns),
    )


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


#: Numbers are told apart by how they are written, so their values are not needed.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_not_json)
_JSON_TYPE = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def members(body: str | None) -> Iterator[tuple[str, str]]:
    """(path, JSON type) of every member of the object in ``body`` and of all objects in it, but not of those in arrays.

    Text that is not one JSON object, or that nests deeper than the parser can follow, has none.
    """
    try:
        record = _DECODER.decode((body or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return
    todo = [("", record)] if isinstance(record, dict) else []
    while todo:
        prefix, fields = todo.pop()
        for name, value in fields.items():
            yield prefix + name, _JSON_TYPE[type(value)]
            if isinstance(value, dict):
                todo.append((f"{prefix}{name}.", value))


def field_types(lines: DataFrame, key: str = "batch_id", body: str = "body") -> DataFrame:
    """(key, path, type) of each line, once for each member path and type that its record has."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, paths, types = [], [], []
            for i, text in enumerate(batch.column(1)):
                for path, kind in dict.fromkeys(members(text.as_py())):
                    rows.append(i)
                    paths.append(path.encode("utf-8", "replace"))  # an escaped half of a surrogate pair is no character
                    types.append(kind)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(paths, pa.binary()).cast(pa.string()), pa.array(types, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "path", "type"])

    key_type = lines.schema[key].dataType.simpleString()
    return lines.select(key, body).mapInArrow(walk, f"{key} {key_type}, path string, type string")
