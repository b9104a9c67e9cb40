"""Operational reports: vehicles, journeys, stops, speeds, delays and occupancy.

All reports are aggregations or windows over the typed event table. Windows
are always partitioned by a key that bounds the rows per partition in time
(a journey, or one operating day of a stop); per-vehicle sequences that are
unbounded in time are processed by day buckets with a small carry-over table.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.datetimes import millis_to_timestamp_col
from fleetlake.functions.dumps import dump_date_of, feed_of
from fleetlake.functions.rows import count_if, oday_date
from fleetlake.operators.filters import not_null_or_nan
from fleetlake.sql_fragments import ms_date, ms_ts, valid
from fleetlake.storage import checkpointed

JOURNEY_KEYS = ["oday", "route", "dir", "start", "unique_vehicle_id"]


def utc_hour(ms: str) -> Column:
    """Start of the UTC hour of epoch milliseconds, as a timestamp.

    Truncation by arithmetic, so zones with non-hour offsets do not shift it.
    """
    return millis_to_timestamp_col(F.floor(F.col(ms) / 3_600_000) * 3_600_000)


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def vehicle_day_summary(events: DataFrame) -> DataFrame:
    """Per vehicle and operating day: events, first and last time, odometer, routes, journeys."""
    journey = F.when(F.col("route").isNotNull() & F.col("dir").isNotNull() & F.col("start").isNotNull(),
                     F.struct("route", "dir", "start"))
    return (events.where(not_null_or_nan("tst") & F.col("unique_vehicle_id").isNotNull()
                         & not_null_or_nan("oday"))
            .groupBy("unique_vehicle_id", oday_date().alias("oday"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.min("tst").alias("_t0"), F.max("tst").alias("_t1"),
                 F.max("odo").alias("max_odo"),
                 F.count_distinct("route").alias("n_routes"),
                 F.count_distinct(journey).alias("n_journeys"))
            .select("unique_vehicle_id", "oday", "n_events",
                    millis_to_timestamp_col("_t0").alias("first_tst"),
                    millis_to_timestamp_col("_t1").alias("last_tst"),
                    "max_odo", "n_routes", "n_journeys"))


def journeys(events: DataFrame) -> DataFrame:
    """Events that belong to a journey: valid time and all five journey keys present.

    ``oday`` is replaced by its UTC date.
    """
    ok = (not_null_or_nan("tst") & not_null_or_nan("oday") & F.col("route").isNotNull()
          & F.col("dir").isNotNull() & F.col("start").isNotNull()
          & F.col("unique_vehicle_id").isNotNull())
    return events.where(ok).withColumn("oday", oday_date())


def journey_summary(events: DataFrame) -> DataFrame:
    """One row per journey with counts, time span, distance and mean speed."""
    stop_served = F.when(_is("event_type", "ARS"), F.col("stop"))
    spd_ok = F.when(not_null_or_nan("spd") & (F.col("spd") >= 0), F.col("spd"))
    return (journeys(events)
            .groupBy(*JOURNEY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(stop_served).alias("n_stops_served"),
                 ((F.max("tst") - F.min("tst")) / 1000.0).alias("duration_s"),
                 (F.max("odo") - F.min("odo")).cast("int").alias("distance_m"),
                 F.avg(spd_ok).alias("avg_spd")))


def stop_event_counts(events: DataFrame) -> DataFrame:
    """Arrivals, departures and door events per stop, route and operating day."""
    kinds = {"n_ars": "ARS", "n_dep": "DEP", "n_doo": "DOO", "n_doc": "DOC", "n_pde": "PDE"}
    return (events.where(F.col("stop").isNotNull() & F.col("route").isNotNull()
                         & not_null_or_nan("oday") & F.col("event_type").isin(list(kinds.values())))
            .groupBy("stop", "route", oday_date().alias("oday"))
            .agg(*[count_if(_is("event_type", v)).alias(k) for k, v in kinds.items()]))


def headways(events: DataFrame) -> DataFrame:
    """Time between consecutive arrivals at each stop of a route and direction.

    Each vehicle journey contributes its first arrival. The window is
    partitioned by operating day, route, direction and stop, which bounds
    every partition to one stop's arrivals of one day.
    """
    arrivals = (events.where(_is("event_type", "ARS") & F.col("stop").isNotNull()
                             & F.col("route").isNotNull() & F.col("dir").isNotNull()
                             & F.col("unique_vehicle_id").isNotNull()
                             & not_null_or_nan("tst") & not_null_or_nan("oday"))
                .groupBy(oday_date().alias("oday"), "route", "dir", "stop", "unique_vehicle_id", "start")
                .agg(F.min("tst").alias("tst")))
    w = Window.partitionBy("oday", "route", "dir", "stop").orderBy("tst", "unique_vehicle_id", "start")
    prev = F.lag("tst").over(w)
    return (arrivals.withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull())
            .select("oday", "route", "dir", "stop",
                    millis_to_timestamp_col("tst").alias("tst"), "unique_vehicle_id",
                    ((F.col("tst") - F.col("_prev")) / 1000.0).alias("headway_s")))


def dwell_times(events: DataFrame) -> DataFrame:
    """Door-open time at stops, per route, direction, stop and UTC hour.

    Within each journey, a door opening (DOO) at a stop is paired with the
    next door closing (DOC) of the same journey at the same stop; the dwell
    is the time between them. One output row per (route, dir, stop, hour of
    the opening) with the number of dwells and their mean, max and total.
    """
    doors = (journeys(events)
             .where(F.col("event_type").isin("DOO", "DOC") & F.col("stop").isNotNull())
             .select(*JOURNEY_KEYS, "stop", "event_type", "tst"))
    w = Window.partitionBy(*JOURNEY_KEYS, "stop").orderBy("tst", "event_type")
    paired = (doors.withColumn("_next_type", F.lead("event_type").over(w))
              .withColumn("_next_tst", F.lead("tst").over(w))
              .where(_is("event_type", "DOO") & (F.col("_next_type") == "DOC"))
              .withColumn("dwell_s", (F.col("_next_tst") - F.col("tst")) / 1000.0)
              .withColumn("hour", utc_hour("tst")))
    return (paired.groupBy("route", "dir", "stop", "hour")
            .agg(F.count(F.lit(1)).alias("n_dwells"),
                 F.avg("dwell_s").alias("avg_dwell_s"),
                 F.max("dwell_s").alias("max_dwell_s"),
                 F.sum("dwell_s").alias("total_dwell_s")))


def _vp_speeds(events: DataFrame) -> DataFrame:
    return events.where(_is("event_type", "VP") & F.col("route").isNotNull()
                        & F.col("dir").isNotNull() & not_null_or_nan("spd") & (F.col("spd") >= 0))


def speed_stats_route_hour(events: DataFrame) -> DataFrame:
    """Speed statistics per route, direction and UTC hour of event time."""
    hour = utc_hour("tst")
    return (_vp_speeds(events).where(not_null_or_nan("tst"))
            .groupBy("route", "dir", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("spd").alias("avg_spd"),
                 F.max("spd").alias("max_spd"),
                 count_if(F.col("spd") < 0.5).alias("n_stationary")))


def speed_quantiles_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of speed per route and direction.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a busy route never collects its rows in one place.
    Its rank error is at most 1/accuracy of the group size.
    """
    return (_vp_speeds(events).groupBy("route", "dir")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("spd", [0.5, 0.9], accuracy).alias("_q"))
            .select("route", "dir", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def occupancy_by_route_day(events: DataFrame) -> DataFrame:
    """Share of reports marked full and mean occupancy per route and operating day."""
    return (events.where(F.col("route").isNotNull() & F.col("occu").isNotNull() & not_null_or_nan("oday"))
            .groupBy("route", oday_date().alias("oday"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("occu").alias("avg_occu"),
                 count_if(F.col("occu") == 100).alias("n_full"))
            .withColumn("full_share", F.col("n_full") / F.col("n")))


def positions_in_bbox(events: DataFrame, lat_min: float, lat_max: float,
                      long_min: float, long_max: float, t0: str, t1: str) -> DataFrame:
    """Positions inside a box (inclusive) with event time in the UTC window [t0, t1).

    The window is turned into epoch milliseconds so the time predicate is a
    plain range on ``tst`` that the parquet reader can use for row-group skipping.
    """
    def _ms(text: str) -> int:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return int(t.timestamp() * 1000)
    lo, hi = _ms(t0), _ms(t1)
    return (events.where(F.col("lat").between(lat_min, lat_max) & F.col("long").between(long_min, long_max)
                         & (F.col("tst") >= lo) & (F.col("tst") < hi) & ~F.isnan("tst"))
            .select("unique_vehicle_id", "route", millis_to_timestamp_col("tst").alias("tst"),
                    "lat", "long"))


def _vehicles_base(events: DataFrame) -> DataFrame:
    return events.where(F.col("route").isNotNull() & F.col("unique_vehicle_id").isNotNull()
                        & not_null_or_nan("oday"))


def distinct_vehicles_per_route_day(events: DataFrame) -> DataFrame:
    """Exact number of distinct vehicles per route and operating day."""
    return (_vehicles_base(events).groupBy("route", oday_date().alias("oday"))
            .agg(F.count_distinct("unique_vehicle_id").alias("n_vehicles"),
                 F.count(F.lit(1)).alias("n_events")))


def approx_distinct_vehicles(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per route and operating day.

    The sketch is a fixed-size aggregation buffer, merged map-side, so the
    cost does not grow with the number of distinct vehicles.
    """
    return (_vehicles_base(events).groupBy("route", oday_date().alias("oday"))
            .agg(F.approx_count_distinct("unique_vehicle_id", rsd).alias("n_vehicles_approx"),
                 F.count(F.lit(1)).alias("n_events")))


def operator_daily_report(events: DataFrame) -> DataFrame:
    """Per operator and operating day: events, vehicles, journeys, rows without direction, VP rows."""
    journey = F.when(F.col("route").isNotNull() & F.col("dir").isNotNull() & F.col("start").isNotNull()
                     & F.col("veh").isNotNull(), F.struct("route", "dir", "start", "veh"))
    return (events.where(F.col("oper").isNotNull() & not_null_or_nan("oday"))
            .groupBy("oper", oday_date().alias("oday"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("veh").alias("n_vehicles"),
                 F.count_distinct(journey).alias("n_journeys"),
                 count_if(F.col("dir").isNull()).alias("n_no_dir"),
                 count_if(_is("event_type", "VP")).alias("n_vp")))


def position_gaps(events: DataFrame, threshold_s: float = 60.0) -> DataFrame:
    """Silences longer than a threshold between a journey's consecutive position reports."""
    pts = (journeys(events).where(_is("event_type", "VP"))
           .select(*JOURNEY_KEYS, "tst").distinct())
    w = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst")
    return (pts.withColumn("_next", F.lead("tst").over(w))
            .where((F.col("_next") - F.col("tst")) > threshold_s * 1000)
            .select(*JOURNEY_KEYS,
                    millis_to_timestamp_col("tst").alias("gap_start"),
                    millis_to_timestamp_col("_next").alias("gap_end"),
                    ((F.col("_next") - F.col("tst")) / 1000.0).alias("gap_s")))


def vehicle_sessions(events: DataFrame, gap_s: float = 900.0) -> DataFrame:
    """Activity sessions of each vehicle, split where reports fall silent for over ``gap_s``.

    A vehicle's history is unbounded in time, so it is never sorted as one
    window partition. Distinct report times are bucketed by UTC day; steps
    and running session starts inside a day come from windows over
    (vehicle, day). A small per-(vehicle, day) summary carries the previous
    day's last report (does the day open a new session?) and the number of
    sessions started on earlier days. The windowed table feeds both the
    summary and the final join; it is written once to the session's
    checkpoint folder, so the events are scanned and shuffled once and a lost
    executor does not send the job back to the scan.
    """
    gap_ms = gap_s * 1000.0
    in_day = Window.partitionBy("unique_vehicle_id", "_day").orderBy("tst")
    pts = checkpointed(events.where(F.col("unique_vehicle_id").isNotNull() & not_null_or_nan("tst"))
           .groupBy("unique_vehicle_id", "tst").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("_day", F.floor(F.col("tst") / 86_400_000))
           .withColumn("_prev", F.lag("tst").over(in_day))
           .withColumn("_new", F.when(F.col("_prev").isNotNull()
                                      & ((F.col("tst") - F.col("_prev")) > gap_ms), 1).otherwise(0))
           .withColumn("_k", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0))))
    by_day = Window.partitionBy("unique_vehicle_id").orderBy("_day")
    days = (pts.groupBy("unique_vehicle_id", "_day")
            .agg(F.min("tst").alias("_first"), F.max("tst").alias("_last"),
                 F.sum("_new").alias("_inner"))
            .withColumn("_carry", F.lag("_last").over(by_day))
            .withColumn("_opens", F.when(F.col("_carry").isNull()
                                         | ((F.col("_first") - F.col("_carry")) > gap_ms), 1).otherwise(0))
            .withColumn("_offset", F.coalesce(
                F.sum(F.col("_opens") + F.col("_inner")).over(
                    by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("unique_vehicle_id", "_day", "_opens", "_offset"))
    return (pts.join(days, ["unique_vehicle_id", "_day"])
            .withColumn("_session", F.col("_offset") + F.col("_opens") + F.col("_k"))
            .groupBy("unique_vehicle_id", "_session")
            .agg(F.min("tst").alias("_s"), F.max("tst").alias("_e"), F.sum("n").alias("n_events"))
            .select("unique_vehicle_id",
                    millis_to_timestamp_col("_s").alias("session_start"),
                    millis_to_timestamp_col("_e").alias("session_end"),
                    F.col("n_events").cast("bigint").alias("n_events")))


def route_day_event_mix(events: DataFrame) -> DataFrame:
    """Share of each canonical event type per route and operating day."""
    counts = (events.where(F.col("route").isNotNull() & not_null_or_nan("oday"))
              .groupBy("route", oday_date().alias("oday"),
                       F.upper(F.trim("event_type")).alias("etype"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("route", "oday")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def delay_stats_by_route(events: DataFrame, late_below_s: int = -180, early_above_s: int = 60) -> DataFrame:
    """Schedule deviation statistics per route, direction and operating day."""
    return (events.where(_is("event_type", "VP") & F.col("route").isNotNull() & F.col("dir").isNotNull()
                         & F.col("dl").isNotNull() & not_null_or_nan("oday"))
            .groupBy("route", "dir", oday_date().alias("oday"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("dl").alias("avg_dl"),
                 F.min("dl").alias("min_dl"),
                 F.max("dl").alias("max_dl"),
                 count_if(F.col("dl") < late_below_s).alias("n_late"),
                 count_if(F.col("dl") > early_above_s).alias("n_early")))


def _lags(events: DataFrame) -> DataFrame:
    return (events.where(not_null_or_nan("received_at") & not_null_or_nan("tst"))
            .select(feed_of(F.col("source_file")).alias("feed"),
                    dump_date_of(F.col("source_file")).alias("dump_date"),
                    (F.col("received_at") - F.col("tst")).alias("lag_ms")))


def reception_lag_stats(events: DataFrame) -> DataFrame:
    """Delivery delay (reception minus event time) per feed and dump date."""
    return (_lags(events).groupBy("feed", "dump_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("lag_ms").alias("min_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.avg("lag_ms").alias("avg_lag_ms"),
                 count_if(F.col("lag_ms") < 0).alias("n_negative"),
                 count_if(F.col("lag_ms") > 3_600_000).alias("n_over_hour")))


def reception_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of delivery delay per feed and dump date."""
    return (_lags(events).groupBy("feed", "dump_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("feed", "dump_date", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


# Expected results as DuckDB SQL (views named as the tables) ---------------

_V = valid
_JOURNEY_OK = (f"{_V('tst')} AND {_V('oday')} AND route IS NOT NULL AND dir IS NOT NULL "
               "AND start IS NOT NULL AND unique_vehicle_id IS NOT NULL")

VEHICLE_DAY_SUMMARY_SQL = f"""
SELECT unique_vehicle_id, {ms_date('oday')} AS oday, count(*) AS n_events,
       {ms_ts('min(tst)')} AS first_tst, {ms_ts('max(tst)')} AS last_tst,
       max(odo) AS max_odo, count(DISTINCT route) AS n_routes,
       count(DISTINCT CASE WHEN route IS NOT NULL AND dir IS NOT NULL AND start IS NOT NULL
                           THEN (route, dir, start) END) AS n_journeys
FROM hfp_events WHERE {_V('tst')} AND unique_vehicle_id IS NOT NULL AND {_V('oday')}
GROUP BY ALL
"""

JOURNEY_SUMMARY_SQL = f"""
SELECT {ms_date('oday')} AS oday, route, dir, start, unique_vehicle_id, count(*) AS n_events,
       count(DISTINCT CASE WHEN event_type = 'ARS' THEN stop END) AS n_stops_served,
       (max(tst) - min(tst)) / 1000.0 AS duration_s,
       CAST(max(odo) - min(odo) AS INTEGER) AS distance_m,
       avg(CASE WHEN {_V('spd')} AND spd >= 0 THEN spd END) AS avg_spd
FROM hfp_events WHERE {_JOURNEY_OK} GROUP BY ALL
"""

STOP_EVENT_COUNTS_SQL = f"""
SELECT stop, route, {ms_date('oday')} AS oday,
       count(*) FILTER (WHERE event_type = 'ARS') AS n_ars,
       count(*) FILTER (WHERE event_type = 'DEP') AS n_dep,
       count(*) FILTER (WHERE event_type = 'DOO') AS n_doo,
       count(*) FILTER (WHERE event_type = 'DOC') AS n_doc,
       count(*) FILTER (WHERE event_type = 'PDE') AS n_pde
FROM hfp_events
WHERE stop IS NOT NULL AND route IS NOT NULL AND {_V('oday')}
  AND event_type IN ('ARS', 'DEP', 'DOO', 'DOC', 'PDE')
GROUP BY ALL
"""

HEADWAYS_SQL = f"""
WITH a AS (
  SELECT {ms_date('oday')} AS oday, route, dir, stop, unique_vehicle_id, start, min(tst) AS tst
  FROM hfp_events
  WHERE event_type = 'ARS' AND stop IS NOT NULL AND route IS NOT NULL AND dir IS NOT NULL
    AND unique_vehicle_id IS NOT NULL AND {_V('tst')} AND {_V('oday')}
  GROUP BY ALL),
b AS (
  SELECT *, lag(tst) OVER (PARTITION BY oday, route, dir, stop
                           ORDER BY tst, unique_vehicle_id, start) AS prev FROM a)
SELECT oday, route, dir, stop, {ms_ts('tst')} AS tst, unique_vehicle_id,
       (tst - prev) / 1000.0 AS headway_s
FROM b WHERE prev IS NOT NULL
"""

SPEED_STATS_ROUTE_HOUR_SQL = f"""
SELECT route, dir, date_trunc('hour', {ms_ts('tst')}) AS hour, count(*) AS n,
       avg(spd) AS avg_spd, max(spd) AS max_spd, count(*) FILTER (WHERE spd < 0.5) AS n_stationary
FROM hfp_events
WHERE event_type = 'VP' AND route IS NOT NULL AND dir IS NOT NULL AND {_V('tst')}
  AND {_V('spd')} AND spd >= 0
GROUP BY ALL
"""

OCCUPANCY_BY_ROUTE_DAY_SQL = f"""
SELECT route, {ms_date('oday')} AS oday, count(*) AS n, avg(occu) AS avg_occu,
       count(*) FILTER (WHERE occu = 100) AS n_full,
       count(*) FILTER (WHERE occu = 100) / count(*) AS full_share
FROM hfp_events WHERE route IS NOT NULL AND occu IS NOT NULL AND {_V('oday')}
GROUP BY ALL
"""

POSITIONS_IN_BBOX_SQL = f"""
SELECT unique_vehicle_id, route, {ms_ts('tst')} AS tst, lat, long
FROM hfp_events
WHERE lat BETWEEN 60.15 AND 60.20 AND long BETWEEN 24.90 AND 25.00
  AND {_V('tst')} AND tst >= epoch_ms(TIMESTAMP '2024-03-05 04:00:00')
  AND tst < epoch_ms(TIMESTAMP '2024-03-05 10:00:00')
"""

DISTINCT_VEHICLES_PER_ROUTE_DAY_SQL = f"""
SELECT route, {ms_date('oday')} AS oday, count(DISTINCT unique_vehicle_id) AS n_vehicles,
       count(*) AS n_events
FROM hfp_events WHERE route IS NOT NULL AND unique_vehicle_id IS NOT NULL AND {_V('oday')}
GROUP BY ALL
"""

OPERATOR_DAILY_REPORT_SQL = f"""
SELECT oper, {ms_date('oday')} AS oday, count(*) AS n_events, count(DISTINCT veh) AS n_vehicles,
       count(DISTINCT CASE WHEN route IS NOT NULL AND dir IS NOT NULL AND start IS NOT NULL
                            AND veh IS NOT NULL THEN (route, dir, start, veh) END) AS n_journeys,
       count(*) FILTER (WHERE dir IS NULL) AS n_no_dir,
       count(*) FILTER (WHERE event_type = 'VP') AS n_vp
FROM hfp_events WHERE oper IS NOT NULL AND {_V('oday')}
GROUP BY ALL
"""

POSITION_GAPS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {ms_date('oday')} AS oday, route, dir, start, unique_vehicle_id, tst
  FROM hfp_events WHERE event_type = 'VP' AND {_JOURNEY_OK}),
q AS (
  SELECT *, lead(tst) OVER (PARTITION BY oday, route, dir, start, unique_vehicle_id ORDER BY tst) AS nxt
  FROM p)
SELECT oday, route, dir, start, unique_vehicle_id, {ms_ts('tst')} AS gap_start,
       {ms_ts('nxt')} AS gap_end, (nxt - tst) / 1000.0 AS gap_s
FROM q WHERE nxt - tst > 60000
"""

VEHICLE_SESSIONS_SQL = f"""
WITH p AS (
  SELECT unique_vehicle_id, tst, count(*) AS n FROM hfp_events
  WHERE unique_vehicle_id IS NOT NULL AND {_V('tst')} GROUP BY ALL),
q AS (
  SELECT *, CASE WHEN lag(tst) OVER w IS NULL OR tst - lag(tst) OVER w > 900000 THEN 1 ELSE 0 END AS s
  FROM p WINDOW w AS (PARTITION BY unique_vehicle_id ORDER BY tst)),
r AS (
  SELECT *, sum(s) OVER (PARTITION BY unique_vehicle_id ORDER BY tst
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM q)
SELECT unique_vehicle_id, {ms_ts('min(tst)')} AS session_start, {ms_ts('max(tst)')} AS session_end,
       CAST(sum(n) AS BIGINT) AS n_events
FROM r GROUP BY unique_vehicle_id, k
"""

ROUTE_DAY_EVENT_MIX_SQL = f"""
WITH c AS (
  SELECT route, {ms_date('oday')} AS oday, upper(trim(event_type)) AS etype, count(*) AS n
  FROM hfp_events WHERE route IS NOT NULL AND {_V('oday')} GROUP BY ALL)
SELECT route, oday, etype, n, n / sum(n) OVER (PARTITION BY route, oday) AS share FROM c
"""

DELAY_STATS_BY_ROUTE_SQL = f"""
SELECT route, dir, {ms_date('oday')} AS oday, count(*) AS n, avg(dl) AS avg_dl,
       min(dl) AS min_dl, max(dl) AS max_dl,
       count(*) FILTER (WHERE dl < -180) AS n_late, count(*) FILTER (WHERE dl > 60) AS n_early
FROM hfp_events
WHERE event_type = 'VP' AND route IS NOT NULL AND dir IS NOT NULL AND dl IS NOT NULL AND {_V('oday')}
GROUP BY ALL
"""

RECEPTION_LAG_STATS_SQL = f"""
SELECT regexp_extract(source_file, '/csv/([^/]+)/', 1) AS feed,
       regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-[0-9]{{2}}\\.csv$', 1) AS dump_date,
       count(*) AS n, min(received_at - tst) AS min_lag_ms, max(received_at - tst) AS max_lag_ms,
       avg(received_at - tst) AS avg_lag_ms,
       count(*) FILTER (WHERE received_at - tst < 0) AS n_negative,
       count(*) FILTER (WHERE received_at - tst > 3600000) AS n_over_hour
FROM hfp_events WHERE {_V('received_at')} AND {_V('tst')}
GROUP BY ALL
"""

DWELL_TIMES_SQL = f"""
WITH d AS (
  SELECT {ms_date('oday')} AS oday, route, dir, start, unique_vehicle_id, stop, event_type, tst
  FROM hfp_events WHERE {_JOURNEY_OK} AND event_type IN ('DOO', 'DOC') AND stop IS NOT NULL),
p AS (
  SELECT *, lead(event_type) OVER w AS nt, lead(tst) OVER w AS ntst FROM d
  WINDOW w AS (PARTITION BY oday, route, dir, start, unique_vehicle_id, stop ORDER BY tst, event_type))
SELECT route, dir, stop, date_trunc('hour', {ms_ts('tst')}) AS hour, count(*) AS n_dwells,
       avg((ntst - tst) / 1000.0) AS avg_dwell_s, max((ntst - tst) / 1000.0) AS max_dwell_s,
       sum((ntst - tst) / 1000.0) AS total_dwell_s
FROM p WHERE event_type = 'DOO' AND nt = 'DOC' GROUP BY ALL
"""
