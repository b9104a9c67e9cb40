"""Row filters and projections of the extract."""
from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import DEFAULT_EVENT_TYPES, DEFAULT_ROUTES, EXTRACT_COLUMNS


def not_null_or_nan(c: Column | str) -> Column:
    """True when a double is present and not NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def filter_routes(df: DataFrame, routes: Iterable[str] = DEFAULT_ROUTES) -> DataFrame:
    """Keep rows whose route equals a listed value exactly.

    Case, spaces and leading zeros count; a null route never matches. As a
    bare ``IN`` on a column, the predicate is pushed into the parquet scan.
    """
    return df.where(F.col("route").isin(list(routes)))


def filter_event_types(df: DataFrame, event_types: Iterable[str] = DEFAULT_EVENT_TYPES) -> DataFrame:
    """Keep rows whose event_type equals a listed value exactly (case-sensitive)."""
    return df.where(F.col("event_type").isin(list(event_types)))


def has_keys() -> Column:
    """The extract's row validation: operating day present (not NaN) and direction present."""
    return not_null_or_nan("oday") & F.col("dir").isNotNull()


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Drop rows lacking an operating day (null or NaN) or a direction."""
    return df.where(has_keys())


def extract_filter(routes: Iterable[str] = DEFAULT_ROUTES,
                   event_types: Iterable[str] = DEFAULT_EVENT_TYPES) -> Column:
    """All three extract filters as one predicate."""
    return (F.col("route").isin(list(routes)) & F.col("event_type").isin(list(event_types))
            & has_keys())


def project_columns(df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Exactly the named columns in the given order; names match case-sensitively."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """All columns except the named ones, in their original order."""
    drop = set(columns)
    missing = drop - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns: {sorted(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])
