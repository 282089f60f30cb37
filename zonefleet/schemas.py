"""Schemas of the tables the jobs read and write, and call-time schema checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text form of event times in CSV files: UTC, millisecond precision, literal Z.
TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])
POLYGON = T.ArrayType(POINT)

PINGS = T.StructType([
    T.StructField("driver", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accuracy_m", T.FloatType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_file", T.StringType()),
])
PING_COLUMNS = [f.name for f in PINGS.fields]

# Fixed four-column layout of CSV export files (fields bind by position).
CSV_LOCATIONS = T.StructType([
    T.StructField("driver", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SESSIONS = T.StructType([
    T.StructField("driver", T.StringType()),
    T.StructField("session_created_at", T.TimestampType()),
    T.StructField("id_zone", T.LongType()),
    T.StructField("count", T.IntegerType()),
])
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]

ZONES = T.StructType([
    T.StructField("zone_pos", T.LongType()),
    T.StructField("id_zone", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("polygon", POLYGON),
])

# One zone document: {"zones": [{"id_zone": long, "polygon": [{"lat":..,"lng":..}]}]}
ZONE_DOCUMENT = T.StructType([
    T.StructField("zones", T.ArrayType(T.StructType([
        T.StructField("id_zone", T.LongType()),
        T.StructField("polygon", POLYGON),
    ]))),
])


class SchemaError(ValueError):
    """A table lacks a column an operator needs, or the column has the wrong type."""


def require_columns(df: DataFrame, required: Mapping[str, T.DataType]) -> None:
    """Fail at call time unless ``df`` has every required column with its type.

    Extra columns are accepted.  Types compare exactly, so a string time
    column where a timestamp is expected is rejected.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in fields:
            problems.append(f"missing column {name!r}")
        elif fields[name] != dtype:
            problems.append(
                f"column {name!r} has type {fields[name].simpleString()}, "
                f"expected {dtype.simpleString()}"
            )
    if problems:
        raise SchemaError("; ".join(problems))


def reject_nested_columns(df: DataFrame) -> None:
    """CSV cannot hold arrays, maps or structs; fail before writing anything."""
    bad = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]
    if bad:
        raise SchemaError(f"columns {bad} cannot be written as CSV")
