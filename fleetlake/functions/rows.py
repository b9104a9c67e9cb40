"""Row-level helpers shared by reports."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.datetimes import millis_to_date_col


def oday_date() -> Column:
    """Operating day as a UTC date (null for null or NaN)."""
    return millis_to_date_col("oday")


def count_if(cond: Column) -> Column:
    """Number of rows where the condition holds (null counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 128-bit fingerprint of whole rows, for finding identical rows cheaply.

    Two independent 64-bit hashes over the values, plus a null mask so that
    values sliding between null positions cannot collide. Grouping on it
    shuffles a few bytes per row instead of the whole row.
    """
    names = list(columns or df.columns)
    kinds = dict(df.dtypes)
    cols = []
    for name in names:
        c = F.col(f"`{name}`")
        if kinds[name] in ("double", "float"):
            # -0.0 equals 0.0, so both must hash alike (NaN hashes canonically already).
            c = F.when(c == 0, F.lit(0.0).cast(kinds[name])).otherwise(c)
        cols.append(c)
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(*cols, mask).alias("h1"),
                    F.xxhash64(mask, *reversed(cols)).alias("h2"))

