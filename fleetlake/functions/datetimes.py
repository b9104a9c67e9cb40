"""Epoch-millisecond conversions and datetime text, independent of the session zone.

Event times arrive as epoch milliseconds held in doubles. These helpers turn
them into UTC timestamps and dates with pure arithmetic (no session-zone
conversion), and render timestamps and dates as text pinned to UTC.
"""
from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
MILLIS_PER_DAY = 86_400_000

# A separator that never occurs in rendered datetimes, so to_csv never quotes.
_UNUSED_SEP = "\u0001"


def valid_millis(c: Column | str) -> Column:
    """The value with NaN turned into null (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def millis_to_timestamp_col(c: Column | str) -> Column:
    """UTC instant of epoch milliseconds; null or NaN gives null.

    Microsecond arithmetic keeps the exact milliseconds and does not touch
    the session time zone.
    """
    ms = valid_millis(c)
    return F.timestamp_micros(F.round(ms * 1000).try_cast("bigint"))


def millis_to_date_col(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds (days floor toward the past)."""
    ms = valid_millis(c)
    return F.date_from_unix_date(F.floor(ms / MILLIS_PER_DAY).try_cast("int"))


def format_timestamp_utc(c: Column | str, pattern: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Timestamp text in the given Spark datetime pattern, rendered in UTC."""
    c = F.col(c) if isinstance(c, str) else c
    opts = {"timeZone": "UTC", "timestampFormat": pattern, "timestampNTZFormat": pattern, "sep": _UNUSED_SEP}
    return F.when(c.isNotNull(), F.to_csv(F.struct(c.alias("t")), opts))


def format_date(c: Column | str, pattern: str = DEFAULT_DATE_FORMAT) -> Column:
    """Date text in the given Spark datetime pattern."""
    c = F.col(c) if isinstance(c, str) else c
    opts = {"timeZone": "UTC", "dateFormat": pattern, "sep": _UNUSED_SEP}
    return F.when(c.isNotNull(), F.to_csv(F.struct(c.alias("d")), opts))


def _require_numeric(df: DataFrame, name: str) -> None:
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.NumericType):
        raise TypeError(
            f"column {name!r} holds {dtype.simpleString()}, expected epoch milliseconds as a number"
        )


def millis_to_timestamp(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Add (or replace in place) a UTC timestamp made from a milliseconds column.

    Non-numeric input (text, dates, timestamps) is an error, so converting a
    column twice fails instead of silently coercing.
    """
    _require_numeric(df, column)
    return df.withColumn(alias or column, millis_to_timestamp_col(column))


def millis_to_date(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Add (or replace in place) the UTC date of a milliseconds column."""
    _require_numeric(df, column)
    return df.withColumn(alias or column, millis_to_date_col(column))


def cast_datetime_columns(
    df: DataFrame,
    timestamp_columns: Iterable[str] = ("received_at", "tst"),
    date_columns: Iterable[str] = ("oday",),
) -> DataFrame:
    """Convert the listed millisecond columns that exist into timestamps and dates.

    Names are matched exactly (case-sensitive) against ``df.columns``; absent
    names are ignored, and a frame with none of them comes back unchanged.
    Columns keep their names and positions. A name in both lists is an error.
    """
    ts_cols = [c for c in dict.fromkeys(timestamp_columns) if c in df.columns]
    date_cols = [c for c in dict.fromkeys(date_columns) if c in df.columns]
    both = set(ts_cols) & set(date_cols)
    if both:
        raise ValueError(f"columns listed both as timestamp and date: {sorted(both)}")
    for name in ts_cols + date_cols:
        _require_numeric(df, name)
    if not ts_cols and not date_cols:
        return df
    conv = {c: millis_to_timestamp_col(F.col(f"`{c}`")) for c in ts_cols}
    conv.update({c: millis_to_date_col(F.col(f"`{c}`")) for c in date_cols})
    return df.withColumns(conv)


def format_datetime_columns(
    df: DataFrame,
    timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT,
    date_format: str = DEFAULT_DATE_FORMAT,
) -> DataFrame:
    """Render every timestamp and every date column as text, chosen by type.

    Timestamps are written in UTC whatever the session zone; nulls stay null.
    """
    conv = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            conv[field.name] = format_timestamp_utc(F.col(f"`{field.name}`"), timestamp_format)
        elif isinstance(field.dataType, T.DateType):
            conv[field.name] = format_date(F.col(f"`{field.name}`"), date_format)
    return df.withColumns(conv) if conv else df
