"""Predicting when vehicles reach their stops, from how fast they went on earlier days.

A journey's travel time to a stop follows the distance it drives. The model is
a pace (seconds a metre) per route, direction and hour of the planned start. A
pace learnt from little driving is drawn towards that of its route and direction,
and this one towards the pace of all, so unseen routes, stops and hours get a
sound prediction too. It is two small tables and a number, fitted and applied by Spark.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.filters import not_null_or_nan
from fleetlake.operators.fleet import JOURNEY_KEYS, journeys

#: Metres of driving that count as much as the pace that a pace is drawn towards.
PRIOR_M = 20_000.0
#: Pace of a fleet without any earlier day: 20 km/h.
FIRST_PACE = 0.18


def stop_arrivals(events: DataFrame) -> DataFrame:
    """First arrival of each journey at each stop: ``travel_s`` and ``distance_m`` since its first report."""
    report = F.struct("tst", "odo")
    arrival = F.when((F.col("event_type") == "ARS") & F.col("stop").isNotNull(), report)
    by_stop = (journeys(events).where(not_null_or_nan(F.col("odo").cast("double")))
               .groupBy(*JOURNEY_KEYS, "stop").agg(F.min(report).alias("_first"), F.min(arrival).alias("_arrival")))
    origin = F.min("_first").over(Window.partitionBy(*JOURNEY_KEYS))  # one row per stop of the journey
    return (by_stop.withColumn("_origin", origin).where(F.col("_arrival").isNotNull())
            .select(*JOURNEY_KEYS, "stop", (F.col("_arrival.odo") - F.col("_origin.odo")).alias("distance_m"),
                    ((F.col("_arrival.tst") - F.col("_origin.tst")) / 1000).alias("travel_s")))


def start_hour() -> Column:
    """Hour of the planned start, null where it isn't a time."""
    return F.regexp_extract("start", "^([0-9]{1,2}):", 1).try_cast("int")


def fit_paces(arrivals: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Paces per (route, dir, hour), per (route, dir) and of all, from ``stop_arrivals``."""
    driven = (arrivals.where("distance_m > 0").groupBy("route", "dir", start_hour().alias("hour"))
              .agg(F.sum("travel_s").alias("s"), F.sum(F.col("distance_m").cast("double")).alias("m")))
    overall = driven.agg(F.sum("s") / F.sum("m")).first()[0] or FIRST_PACE

    def drawn(towards: Column) -> Column:
        return (F.col("s") + PRIOR_M * towards) / (F.col("m") + PRIOR_M)

    by_route = (driven.groupBy("route", "dir").agg(F.sum("s").alias("s"), F.sum("m").alias("m"))
                .select("route", "dir", drawn(F.lit(overall)).alias("route_pace")))
    by_hour = (driven.where("hour is not null").join(by_route, ["route", "dir"])
               .select("route", "dir", "hour", drawn(F.col("route_pace")).alias("hour_pace")))
    return by_hour, by_route, overall


def predict_arrivals(events: DataFrame) -> DataFrame:
    """Arrivals of the latest operating day with the travel time predicted from all earlier days.

    Columns: the journey, ``stop``, ``distance_m``, ``travel_s`` as it was, and
    ``predicted_s``, which uses nothing else of that day and is never null.
    """
    arrivals = stop_arrivals(events)
    latest = arrivals.agg(F.max("oday")).first()[0]
    by_hour, by_route, overall = fit_paces(arrivals.where(F.col("oday") < F.lit(latest)))
    pace = F.coalesce("hour_pace", "route_pace", F.lit(overall))
    return (arrivals.where(F.col("oday") == F.lit(latest)).withColumn("hour", start_hour())
            .join(by_route, ["route", "dir"], "left").join(by_hour, ["route", "dir", "hour"], "left")
            .select(*JOURNEY_KEYS, "stop", "distance_m", "travel_s",
                    (F.greatest("distance_m", F.lit(0)) * pace).alias("predicted_s")))
