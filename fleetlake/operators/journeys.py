"""Rebuilding journeys from fragmented, late and re-delivered events.

Events arrive split over hourly dumps, some hours late, some delivered
twice. Reconstruction first keeps one copy of each event (the one from the
earliest dump), then assigns every event of a vehicle to one journey:

* an event with all journey keys (operating day, route, direction, start
  time, vehicle) belongs to that journey;
* an event missing some keys takes those of the nearer of its neighbours: the
  last event before and the first one after it of the same vehicle and UTC day
  that have all keys, unless they contradict what the event says itself;
* an event without a vehicle or a valid time cannot be placed and gets no
  journey.

The window is partitioned by (vehicle, UTC day of event time), which bounds
every partition to one vehicle-day however long the history grows.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.datetimes import millis_to_timestamp_col
from fleetlake.functions.rows import oday_date, row_fingerprint
from fleetlake.operators.filters import not_null_or_nan
from fleetlake.operators.quality import dedup_events

KEY_FIELDS = ["oday", "route", "dir", "start"]


def assign_journeys(events: DataFrame) -> DataFrame:
    """One row per distinct event with its journey (or none when it cannot be placed).

    Columns: uuid, source_file, tst, unique_vehicle_id, event_type, oday, route,
    dir, start, journey_id, assigned_by ('keys', 'carried_forward',
    'carried_back' or null).
    """
    # Only these columns are shuffled; events without a uuid are told apart by a fingerprint of the whole row.
    used = ["source_file", "uuid", "tst", "unique_vehicle_id", "event_type", "oday", "route", "dir", "start"]
    whole_row = F.when(F.col("uuid").isNull(), row_fingerprint(events))
    ev = (dedup_events(events.select(*used, whole_row.alias("_row_id")))
          .select("uuid", "source_file", "tst", "unique_vehicle_id", "event_type",
                  F.when(not_null_or_nan("oday"), oday_date()).alias("oday"),
                  "route", "dir", "start"))
    placeable = F.col("unique_vehicle_id").isNotNull() & not_null_or_nan("tst")
    complete = F.col("oday").isNotNull() & F.col("route").isNotNull() & F.col("dir").isNotNull() \
        & F.col("start").isNotNull()
    own = F.when(complete, F.struct(*KEY_FIELDS))
    bucket = F.floor(F.col("tst") / 86_400_000)
    order = ["tst", "source_file", "uuid"]
    w_before = (Window.partitionBy("unique_vehicle_id", "_day").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, 0))
    w_after = (Window.partitionBy("unique_vehicle_id", "_day").orderBy(*order)
               .rowsBetween(0, Window.unboundedFollowing))
    near = F.when(complete, F.struct(*KEY_FIELDS, "tst"))
    placed = (ev.where(placeable).withColumn("_day", bucket).withColumn("_own", own).withColumn("_near", near)
              .withColumn("_prev", F.last("_near", ignorenulls=True).over(w_before))
              .withColumn("_next", F.first("_near", ignorenulls=True).over(w_after)))

    def agrees(neighbour: str) -> Column:
        """Whether a neighbour's journey contradicts nothing that the event says itself."""
        same = F.col(neighbour).isNotNull()
        for k in KEY_FIELDS:
            same &= F.col(k).isNull() | F.coalesce(F.col(k) == F.col(f"{neighbour}.{k}"), F.lit(False))
        return same

    before, after = agrees("_prev"), agrees("_next")
    nearer = F.col("tst") - F.col("_prev.tst") <= F.col("_next.tst") - F.col("tst")
    how = (F.when(F.col("_own").isNotNull(), F.lit("keys"))
           .when(before & (~after | nearer), F.lit("carried_forward"))
           .when(after, F.lit("carried_back")))
    placed = placed.withColumn("assigned_by", how)
    taken = lambda c: F.struct(*[F.col(f"{c}.{k}").alias(k) for k in KEY_FIELDS])
    key = (F.when(F.col("assigned_by") == "keys", F.col("_own"))
           .when(F.col("assigned_by") == "carried_forward", taken("_prev"))
           .when(F.col("assigned_by") == "carried_back", taken("_next")))
    placed = placed.select("uuid", "source_file", "tst", "unique_vehicle_id", "event_type",
                           key.alias("_k"), "assigned_by")
    placed = placed.select("uuid", "source_file", "tst", "unique_vehicle_id", "event_type",
                           *[F.col(f"_k.{k}").alias(k) for k in KEY_FIELDS],
                           F.when(F.col("_k").isNotNull(),
                                  F.xxhash64(F.col("_k.oday"), F.col("_k.route"), F.col("_k.dir"),
                                             F.col("_k.start"), F.col("unique_vehicle_id")))
                           .alias("journey_id"),
                           "assigned_by")
    unplaced = ev.where(~F.coalesce(placeable, F.lit(False))).select(
        "uuid", "source_file", "tst", "unique_vehicle_id", "event_type",
        *[F.lit(None).cast(t).alias(k) for k, t in
          zip(KEY_FIELDS, ["date", "string", "int", "string"])],
        F.lit(None).cast("bigint").alias("journey_id"), F.lit(None).cast("string").alias("assigned_by"))
    return placed.unionByName(unplaced)


def journey_reconstruction(events: DataFrame) -> DataFrame:
    """Journeys rebuilt from all dumps: one row per journey with its events and span.

    Columns: journey_id, oday, route, dir, start, unique_vehicle_id,
    n_events, n_carried (events placed by a neighbour's keys), n_dumps
    (distinct dumps the events came from), first_tst, last_tst.
    """
    a = assign_journeys(events).where(F.col("journey_id").isNotNull())
    return (a.groupBy("journey_id", *KEY_FIELDS, "unique_vehicle_id")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.sum(F.when(F.col("assigned_by") != "keys", 1).otherwise(0)).cast("bigint").alias("n_carried"),
                 F.count_distinct("source_file").alias("n_dumps"),
                 F.min("tst").alias("_t0"), F.max("tst").alias("_t1"))
            .select("journey_id", *KEY_FIELDS, "unique_vehicle_id", "n_events", "n_carried", "n_dumps",
                    millis_to_timestamp_col("_t0").alias("first_tst"),
                    millis_to_timestamp_col("_t1").alias("last_tst")))
