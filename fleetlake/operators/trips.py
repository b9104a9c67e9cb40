"""Fastest trips between stops as vehicles really ran, transfers included.

A trip starts with a departure and is a chain of rides, each leaving from the
stop where the one before arrived. Trips are extended by one ride per round,
from every stop that the round before reached sooner than any trip with fewer
rides, until nothing is reached sooner. What is kept of a start is thus one
arrival per stop and round, never the trips themselves.

Rides are matched by stop and half-hour of departure, so a busy stop is spread
over as many keys as there are half-hours in the history.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.fleet import JOURNEY_KEYS
from fleetlake.operators.timetable import STOP_EVENTS_SQL, stop_events
from fleetlake.storage import checkpointed

LONGEST_MIN = 30


def rides(events: DataFrame, longest_ms: int) -> DataFrame:
    """Each departure with the journey's next arrival at every other stop, in at most ``longest_ms``.

    Columns: ``stop`` and ``left_at``, ``to_stop`` and ``reached_at``.
    """
    # A departure meets only the arrivals of its own journey.
    calls = stop_events(events).select(*JOURNEY_KEYS, "stop", "event_type", "tst").distinct()
    left = calls.where("event_type = 'DEP'").select(*JOURNEY_KEYS, "stop", F.col("tst").alias("left_at"))
    reached = calls.where("event_type = 'ARS'").select(
        *JOURNEY_KEYS, F.col("stop").alias("to_stop"), F.col("tst").alias("reached_at"))
    return (left.join(reached, JOURNEY_KEYS)
            .where((F.col("to_stop") != F.col("stop")) & (F.col("reached_at") > F.col("left_at"))
                   & (F.col("reached_at") - F.col("left_at") <= longest_ms))
            .groupBy("stop", "left_at", "to_stop").agg(F.min("reached_at").alias("reached_at")))


def fastest_trips(events: DataFrame, longest_min: int = LONGEST_MIN) -> DataFrame:
    """Shortest trip between any two stops over all days, of at most ``longest_min`` minutes.

    Columns: ``from_stop``, ``to_stop``, ``fastest_s`` (waiting included) and
    ``n_transfers``, the fewest among the trips of that duration.
    """
    longest_ms = longest_min * 60_000

    def slot(time: Column) -> Column:
        return F.floor(time / longest_ms)

    ride = checkpointed(rides(events, longest_ms))
    onward = ride.withColumn("slot", slot(F.col("left_at")))
    start = ["from_stop", "started_at"]
    rounds = [ride.select(F.col("stop").alias("from_stop"), F.col("left_at").alias("started_at"),
                          F.col("to_stop").alias("stop"), "reached_at", F.lit(0).alias("n_transfers"))]
    while not rounds[-1].isEmpty():
        last_start = F.col("started_at") + longest_ms
        waiting = rounds[-1].select(*start, "stop", F.col("reached_at").alias("since"), F.explode(
            F.sequence(slot(F.col("reached_at")), slot(last_start))).alias("slot"))
        reached = (waiting.join(onward, ["stop", "slot"])
                   .where((F.col("left_at") >= F.col("since")) & (F.col("reached_at") <= last_start)
                          & (F.col("to_stop") != F.col("from_stop")))
                   .groupBy(*start, F.col("to_stop").alias("stop")).agg(F.min("reached_at").alias("reached_at")))
        before = (reduce(DataFrame.unionByName, rounds).groupBy(*start, "stop")
                  .agg(F.min("reached_at").alias("sooner_at")))
        sooner = F.col("sooner_at").isNull() | (F.col("reached_at") < F.col("sooner_at"))
        rounds.append(checkpointed(reached.join(before, [*start, "stop"], "left").where(sooner)
                                   .select(*start, "stop", "reached_at", F.lit(len(rounds)).alias("n_transfers"))))
    took = F.struct(((F.col("reached_at") - F.col("started_at")) / 1000).alias("fastest_s"), "n_transfers")
    return (reduce(DataFrame.unionByName, rounds).groupBy("from_stop", F.col("stop").alias("to_stop"))
            .agg(F.min(took).alias("trip")).select("from_stop", "to_stop", "trip.*"))


# Every trip there is, as DuckDB SQL; for small tables.
FASTEST_TRIPS_SQL = f"""
WITH RECURSIVE {STOP_EVENTS_SQL},
r AS (
  SELECT DISTINCT d.stop AS a, d.tst AS left_at, s.stop AS b, s.tst AS reached_at
  FROM e d JOIN e s USING (oday, route, dir, start, unique_vehicle_id)
  WHERE d.event_type = 'DEP' AND s.event_type = 'ARS' AND s.stop <> d.stop AND s.tst > d.tst),
t AS (
  SELECT a AS from_stop, left_at AS started_at, b AS to_stop, reached_at, 0 AS n
  FROM r WHERE reached_at - left_at <= {LONGEST_MIN * 60_000}
  UNION
  SELECT from_stop, started_at, b, r.reached_at, n + 1
  FROM t JOIN r ON r.a = t.to_stop AND r.left_at >= t.reached_at
  WHERE r.reached_at - started_at <= {LONGEST_MIN * 60_000})
SELECT DISTINCT ON (from_stop, to_stop) from_stop, to_stop, (reached_at - started_at) / 1000 AS fastest_s, n AS n_transfers
FROM t WHERE from_stop <> to_stop ORDER BY fastest_s, n
"""
