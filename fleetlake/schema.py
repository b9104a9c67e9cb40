"""Fixed schemas of vehicle event dumps.

Hourly dumps are headerless comma-separated text with 44 fields in a fixed
order. Nothing is ever inferred: names and types are bound by position.
"""
from __future__ import annotations

from pyspark.sql import types as T

# The 44 dump fields in file order with their types. The order is alphabetical
# except that route_id comes before route.
RAW_FIELDS: list[tuple[str, str]] = [
    ("acc", "double"), ("desi", "int"), ("dir", "int"), ("direction_id", "int"),
    ("dl", "int"), ("dr_type", "string"), ("drst", "boolean"),
    ("event_type", "string"), ("geohash_level", "int"), ("hdg", "int"),
    ("headsign", "string"), ("is_ongoing", "boolean"),
    ("journey_start_time", "string"), ("journey_type", "string"), ("jrn", "int"),
    ("lat", "double"), ("line", "int"), ("loc", "string"), ("long", "double"),
    ("mode", "string"), ("next_stop_id", "int"), ("occu", "int"),
    ("oday", "double"), ("odo", "int"), ("oper", "int"),
    ("owner_operator_id", "string"), ("received_at", "double"),
    ("route_id", "string"), ("route", "string"), ("seq", "int"), ("spd", "double"),
    ("start", "string"), ("stop", "int"), ("topic_latitude", "double"),
    ("topic_longitude", "double"), ("topic_prefix", "string"),
    ("topic_version", "string"), ("tsi", "double"), ("tst", "double"),
    ("unique_vehicle_id", "string"), ("uuid", "string"), ("veh", "int"),
    ("vehicle_number", "int"), ("version", "int"),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_TYPES: dict[str, str] = dict(RAW_FIELDS)

# The 17 columns the daily extract keeps, in output order.
EXTRACT_COLUMNS: list[str] = [
    "event_type", "route", "dir", "oper", "veh", "oday", "start", "stop", "tst",
    "tsi", "loc", "lat", "long", "spd", "odo", "drst", "occu",
]

# Default extract filters and datetime column roles.
DEFAULT_ROUTES: list[str] = ["1056", "1059"]
DEFAULT_EVENT_TYPES: list[str] = ["VP", "DOO", "DOC", "PDE", "ARS"]
DEFAULT_TIMESTAMP_COLUMNS: list[str] = ["received_at", "tst"]
DEFAULT_DATE_COLUMNS: list[str] = ["oday"]

# Default feeds: (blob prefix, result prefix) pairs.
DEFAULT_FEEDS: list[tuple[str, str]] = [
    ("csv/VehiclePosition", "vp"),
    ("csv/OtherEvent", "ev"),
]

_SPARK_TYPES = {
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}


def raw_schema() -> T.StructType:
    """The typed 44-column schema, every field nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in RAW_FIELDS])


def raw_text_schema() -> T.StructType:
    """The 44 columns as strings, for reading before typed conversion."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS])


def extract_schema() -> T.StructType:
    """The written extract: raw types, except oday and tst held as text."""
    fields = []
    for name in EXTRACT_COLUMNS:
        kind = "string" if name in ("oday", "tst") else RAW_TYPES[name]
        fields.append(T.StructField(name, _SPARK_TYPES[kind], True))
    return T.StructType(fields)
