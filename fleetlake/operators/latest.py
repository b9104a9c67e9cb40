"""Latest known position per vehicle, kept as a mergeable table.

The reduction picks, per vehicle, the report with the largest event time,
then the largest reception time (missing reception ranks last), then the
largest remaining values as a deterministic tie-break. Because that choice is
a maximum over a total order, merging batches in any order, or merging one
batch twice, yields the same table.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.datetimes import millis_to_timestamp_col
from fleetlake.operators.filters import not_null_or_nan

POSITION_COLUMNS = ["unique_vehicle_id", "tst", "lat", "long", "route", "dir", "spd", "source_file"]


def position_candidates(events: DataFrame) -> DataFrame:
    """Reports usable as a position: vehicle, valid time and both coordinates present.

    Output keeps ``tst`` as epoch milliseconds plus an ordering key for reception.
    """
    rec = F.coalesce(F.nanvl("received_at", F.lit(None).cast("double")), F.lit(float("-inf")))
    return (events.where(F.col("unique_vehicle_id").isNotNull() & not_null_or_nan("tst")
                         & F.col("lat").isNotNull() & F.col("long").isNotNull())
            .select(*POSITION_COLUMNS, rec.alias("_rec")))


def reduce_latest(candidates: DataFrame) -> DataFrame:
    """One row per vehicle: the maximum of (tst, reception, values).

    A single ``max`` over a struct; partial aggregation reduces every
    vehicle to one row per partition before the shuffle, so a vehicle
    with very many reports costs no more than any other.
    """
    rest = [c for c in POSITION_COLUMNS if c not in ("unique_vehicle_id", "tst")]
    best = F.max(F.struct("tst", "_rec", *rest)).alias("_b")
    return (candidates.groupBy("unique_vehicle_id").agg(best)
            .select("unique_vehicle_id", "_b.tst", "_b._rec", *[f"_b.{c}" for c in rest]))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of events into a latest-position state table (same layout as ``reduce_latest``)."""
    fresh = reduce_latest(position_candidates(batch))
    if current is None:
        return fresh
    return reduce_latest(current.select(*fresh.columns).unionByName(fresh))


def present_latest(state: DataFrame) -> DataFrame:
    """The state table as reported: event time as a UTC timestamp."""
    return state.select("unique_vehicle_id", millis_to_timestamp_col("tst").alias("tst"),
                        "lat", "long", "route", "dir", "spd", "source_file")


def latest_vehicle_position(events: DataFrame) -> DataFrame:
    """Latest position of every vehicle over a whole event table."""
    return present_latest(reduce_latest(position_candidates(events)))


# Expected results as DuckDB SQL (views named as the tables) ---------------

LATEST_VEHICLE_POSITION_SQL = """
SELECT unique_vehicle_id, make_timestamp(CAST(round(tst * 1000) AS BIGINT)) AS tst,
       lat, long, route, dir, spd, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_vehicle_id
    ORDER BY tst DESC,
             coalesce(CASE WHEN isnan(received_at) THEN NULL ELSE received_at END, '-inf'::DOUBLE) DESC,
             lat DESC NULLS LAST, long DESC NULLS LAST, route DESC NULLS LAST, dir DESC NULLS LAST,
             spd DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM hfp_events
  WHERE unique_vehicle_id IS NOT NULL AND tst IS NOT NULL AND NOT isnan(tst)
    AND lat IS NOT NULL AND long IS NOT NULL)
WHERE rn = 1
"""
