"""The realised timetable: stop visits, running times between stops and turnarounds, from arrivals and departures."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import sql_fragments as Q
from fleetlake.functions.datetimes import millis_to_timestamp_col
from fleetlake.operators.fleet import JOURNEY_KEYS, journeys


def stop_events(events: DataFrame) -> DataFrame:
    """Arrivals (ARS) and departures (DEP) of journeys at a stop."""
    return (journeys(events).where(F.col("event_type").isin("ARS", "DEP") & F.col("stop").isNotNull())
            .select(*JOURNEY_KEYS, "stop", "event_type", "tst", "dl"))


def stop_visits(events: DataFrame) -> DataFrame:
    """When each journey reached and left each of its stops, and its delay there.

    The departure is the first one that isn't before the arrival. Stops are
    numbered in the order the journey reached them (or left them, where no
    arrival was reported). Repeated reports change nothing.
    """
    arriving = F.col("event_type") == "ARS"
    visit = Window.partitionBy(*JOURNEY_KEYS, "stop")
    visits = (stop_events(events)
              .withColumn("_arrival", F.min(F.when(arriving, F.col("tst"))).over(visit))
              .groupBy(*JOURNEY_KEYS, "stop")
              .agg(F.min("_arrival").alias("_arrival"),
                   F.min(F.when(~arriving & (F.col("_arrival").isNull() | (F.col("tst") >= F.col("_arrival"))),
                                F.col("tst"))).alias("_departure"),
                   F.min(F.when(arriving & (F.col("tst") == F.col("_arrival")), F.col("dl"))).alias("arrival_dl")))
    in_order = Window.partitionBy(*JOURNEY_KEYS).orderBy(F.coalesce("_arrival", "_departure"), "stop")
    return visits.select(*JOURNEY_KEYS, "stop", F.row_number().over(in_order).alias("stop_no"),
                         millis_to_timestamp_col("_arrival").alias("arrival"),
                         millis_to_timestamp_col("_departure").alias("departure"), "arrival_dl")


def link_running_times(events: DataFrame) -> DataFrame:
    """Running times between neighbouring stops per route, direction and UTC hour of departure.

    A run is a departure followed directly by the journey's arrival at another
    stop. The median and the 90th percentile are observed times: the smallest
    that at least half, or nine tenths, of the runs don't exceed.
    """
    in_order = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst", "event_type", "stop")  # ARS before DEP
    following = {c: F.lead(c).over(in_order).alias(f"next_{c}") for c in ("event_type", "stop", "tst")}
    runs = (stop_events(events).drop("dl").distinct().select("*", *following.values())
            .where("event_type = 'DEP' and next_event_type = 'ARS' and next_stop <> stop"))
    return (runs.select("route", "dir", F.col("stop").alias("from_stop"), F.col("next_stop").alias("to_stop"),
                        F.pmod(F.floor(F.col("tst") / 3_600_000), F.lit(24)).cast("int").alias("hour"),
                        ((F.col("next_tst") - F.col("tst")) / 1000).alias("_s"))
            .groupBy("route", "dir", "from_stop", "to_stop", "hour")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _s)").alias("median_s"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _s)").alias("p90_s")))


def vehicle_turnarounds(events: DataFrame) -> DataFrame:
    """Time each vehicle has between two journeys, with the delay it brings and takes along.

    A turnaround is an arrival followed directly, within the vehicle's operating
    day, by a departure of another journey. Repeated reports count once, with
    their smallest known delay.
    """
    journey = ["route", "dir", "start"]
    reports = (stop_events(events).groupBy(*JOURNEY_KEYS, "stop", "event_type", "tst").agg(F.min("dl").alias("dl")))
    in_order = (Window.partitionBy("oday", "unique_vehicle_id")
                .orderBy("tst", "event_type", *journey, "stop"))  # ARS before DEP
    following = F.lead(F.struct("event_type", *journey, "stop", "tst", "dl")).over(in_order)
    other_journey = F.struct(*journey) != F.struct(*[F.col(f"next.{c}").alias(c) for c in journey])
    return (reports.withColumn("next", following)
            .where((F.col("event_type") == "ARS") & (F.col("next.event_type") == "DEP") & other_journey)
            .select("oday", "unique_vehicle_id", millis_to_timestamp_col("tst").alias("arrival"),
                    millis_to_timestamp_col("next.tst").alias("departure"),
                    *[F.col(c).alias(f"from_{c}") for c in (*journey, "stop")],
                    *[F.col(f"next.{c}").alias(f"to_{c}") for c in (*journey, "stop")],
                    ((F.col("next.tst") - F.col("tst")) / 1000).alias("layover_s"),
                    F.col("dl").alias("arrival_dl"), F.col("next.dl").alias("departure_dl")))


# Expected results as DuckDB SQL (views named as the tables) ---------------

STOP_EVENTS_SQL = f"""
e AS (
  SELECT {Q.ms_date('oday')} AS oday, route, dir, start, unique_vehicle_id, stop, event_type, tst, dl
  FROM hfp_events
  WHERE event_type IN ('ARS', 'DEP') AND {Q.valid('oday')} AND {Q.valid('tst')} AND route IS NOT NULL
    AND dir IS NOT NULL AND start IS NOT NULL AND unique_vehicle_id IS NOT NULL AND stop IS NOT NULL)"""
_JOURNEY = "oday, route, dir, start, unique_vehicle_id"

STOP_VISITS_SQL = f"""
WITH {STOP_EVENTS_SQL},
a AS (SELECT {_JOURNEY}, stop, min(tst) FILTER (WHERE event_type = 'ARS') AS a FROM e GROUP BY ALL),
v AS (
  SELECT {_JOURNEY}, stop, a,
         min(tst) FILTER (WHERE event_type = 'DEP' AND (a IS NULL OR tst >= a)) AS d,
         min(dl) FILTER (WHERE event_type = 'ARS' AND tst = a) AS arrival_dl
  FROM e JOIN a USING ({_JOURNEY}, stop) GROUP BY ALL)
SELECT {_JOURNEY}, stop,
       CAST(row_number() OVER (PARTITION BY {_JOURNEY} ORDER BY coalesce(a, d), stop) AS INTEGER) AS stop_no,
       {Q.ms_ts('a')} AS arrival, {Q.ms_ts('d')} AS departure, arrival_dl
FROM v
"""

LINK_RUNNING_TIMES_SQL = f"""
WITH {STOP_EVENTS_SQL},
d AS (SELECT DISTINCT {_JOURNEY}, stop, event_type, tst FROM e),
n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(stop) OVER w AS next_stop, lead(tst) OVER w AS next_tst
  FROM d WINDOW w AS (PARTITION BY {_JOURNEY} ORDER BY tst, event_type, stop)),
r AS (
  SELECT route, dir, stop AS from_stop, next_stop AS to_stop,
         CAST(floor(tst / 3600000) AS BIGINT) % 24 AS hour, (next_tst - tst) / 1000 AS s
  FROM n WHERE event_type = 'DEP' AND next_type = 'ARS' AND next_stop <> stop),
k AS (
  SELECT *, row_number() OVER (PARTITION BY route, dir, from_stop, to_stop, hour ORDER BY s) AS i,
         count(*) OVER (PARTITION BY route, dir, from_stop, to_stop, hour) AS n FROM r)
SELECT route, dir, from_stop, to_stop, CAST(hour AS INTEGER) AS hour, count(*) AS n_runs,
       min(s) FILTER (WHERE 2 * i >= n) AS median_s, min(s) FILTER (WHERE 10 * i >= 9 * n) AS p90_s
FROM k GROUP BY route, dir, from_stop, to_stop, hour
"""

VEHICLE_TURNAROUNDS_SQL = f"""
WITH {STOP_EVENTS_SQL},
d AS (SELECT {_JOURNEY}, stop, event_type, tst, min(dl) AS dl FROM e GROUP BY ALL),
n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(route) OVER w AS to_route, lead(dir) OVER w AS to_dir,
         lead(start) OVER w AS to_start, lead(stop) OVER w AS to_stop, lead(tst) OVER w AS left_at,
         lead(dl) OVER w AS departure_dl
  FROM d WINDOW w AS (PARTITION BY oday, unique_vehicle_id ORDER BY tst, event_type, route, dir, start, stop))
SELECT oday, unique_vehicle_id, {Q.ms_ts('tst')} AS arrival, {Q.ms_ts('left_at')} AS departure,
       route AS from_route, dir AS from_dir, start AS from_start, stop AS from_stop,
       to_route, to_dir, to_start, to_stop, (left_at - tst) / 1000 AS layover_s, dl AS arrival_dl, departure_dl
FROM n WHERE event_type = 'ARS' AND next_type = 'DEP' AND (route, dir, start) <> (to_route, to_dir, to_start)
"""
