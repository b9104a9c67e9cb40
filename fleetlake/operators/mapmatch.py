"""Snapping vehicle positions onto a route network.

The network is the published one or, where none is published, one derived
from the events: a stop's position is the median position of arrival (ARS)
reports at it, and a route-direction's segments are the consecutive stop pairs
that journeys were seen arriving at. Positions are projected to local metres (x east,
y north), with the east scale of one latitude per route and direction, so
that lengths are right in every direction.

Matching never pairs every position with every segment of its route:
segments are indexed by the grid cells they pass and the cells around
those, and a position looks only at its own cell. With the cell edge equal
to the snap radius, every segment within that radius is among the candidates, so the nearest one is found
exactly; positions farther than the radius from every segment stay
unmatched. The network is small (routes x stops) and is checkpointed once. Per journey, the matched positions in time order give the path
(the sequence of segments) and the distance travelled along it.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.fleet import JOURNEY_KEYS, journeys
from fleetlake.storage import checkpointed

METRES_PER_DEGREE = 111_195.0


def _x(lon: Column, ref_lat: Column) -> Column:
    return lon * F.cos(F.radians(ref_lat)) * METRES_PER_DEGREE


def _y(lat: Column) -> Column:
    return lat * METRES_PER_DEGREE


def arrivals(events: DataFrame) -> DataFrame:
    """Arrival (ARS) reports of journeys at a stop: journey keys, stop, time and position."""
    return (journeys(events)
            .where((F.col("event_type") == "ARS") & F.col("stop").isNotNull())
            .select(*JOURNEY_KEYS, "stop", "tst", "lat", "long"))


def stop_positions(ars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median arrival position of each stop of each route and direction (from ``arrivals``)."""
    ars = ars.where(F.col("lat").isNotNull() & F.col("long").isNotNull()
                    & ~((F.col("lat") == 0.0) & (F.col("long") == 0.0)))
    return (ars.groupBy("route", "dir", "stop")
            .agg(F.percentile_approx("lat", 0.5, accuracy).alias("lat"),
                 F.percentile_approx("long", 0.5, accuracy).alias("long")))


def stop_pairs(ars: DataFrame) -> DataFrame:
    """Consecutive stops of journeys (by first arrival time), distinct per route and direction."""
    first = ars.groupBy(*JOURNEY_KEYS, "stop").agg(F.min("tst").alias("tst"))
    w = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst", "stop")
    return (first.withColumn("next_stop", F.lead("stop").over(w))
            .where(F.col("next_stop").isNotNull() & (F.col("next_stop") != F.col("stop")))
            .select("route", "dir", F.col("stop").alias("from_stop"), F.col("next_stop").alias("to_stop"))
            .distinct())


def route_network(events: DataFrame) -> DataFrame:
    """Segments per route and direction with end points in metres.

    Columns: route, dir, segment (text ``from-to``), ax, ay, bx, by, length_m,
    ref_lat (the mean latitude of the stops, which sets the east scale).
    Arrival reports, a small share of all reports, are read once and
    checkpointed; stop positions and stop pairs both come from them.
    """
    ars = checkpointed(arrivals(events))
    stops = stop_positions(ars)
    middle = stops.groupBy("route", "dir").agg(F.avg("lat").alias("ref_lat"))
    pos = checkpointed(stops.join(middle, ["route", "dir"]))
    a = pos.select("route", "dir", F.col("stop").alias("from_stop"),
                   _x(F.col("long"), F.col("ref_lat")).alias("ax"), _y(F.col("lat")).alias("ay"), "ref_lat")
    b = pos.select("route", "dir", F.col("stop").alias("to_stop"),
                   _x(F.col("long"), F.col("ref_lat")).alias("bx"), _y(F.col("lat")).alias("by"))
    segs = (stop_pairs(ars).join(a, ["route", "dir", "from_stop"]).join(b, ["route", "dir", "to_stop"]))
    return segs.select(
        "route", "dir",
        F.concat_ws("-", F.col("from_stop").cast("string"), F.col("to_stop").cast("string")).alias("segment"),
        "ax", "ay", "bx", "by",
        F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2).alias("length_m"),
        "ref_lat")


def published_network(segments: DataFrame) -> DataFrame:
    """The published pieces of each route and direction, in the columns of ``route_network``.

    Variants of a route repeat most of their pieces; of pieces with the same
    ends, the one with the smallest id stays.
    """
    ends = ["from_lat", "from_long", "to_lat", "to_long"]
    pieces = segments.groupBy("route", "dir", *ends).agg(F.min("segment_id").cast("string").alias("segment"))
    middle = pieces.groupBy("route", "dir").agg(F.avg("from_lat").alias("ref_lat"))
    scale = F.col("ref_lat")
    placed = pieces.join(middle, ["route", "dir"]).select(
        "route", "dir", "segment", _x(F.col("from_long"), scale).alias("ax"), _y(F.col("from_lat")).alias("ay"),
        _x(F.col("to_long"), scale).alias("bx"), _y(F.col("to_lat")).alias("by"), "ref_lat")
    length = F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
    return placed.withColumn("length_m", length)


def segment_cells(network: DataFrame, cell_m: float) -> DataFrame:
    """Each segment once per grid cell that lies within one cell of it.

    For every column of cells, only the part of the segment that runs through
    it and its two neighbours counts, so a long diagonal segment is registered
    along its line and not all over its bounding box.
    """
    def cell(c: Column) -> Column:
        return F.floor(c / cell_m)

    dx = F.col("bx") - F.col("ax")

    def y_at(x: Column, level: float) -> Column:
        """Height where the segment passes ``x``; at one of its ends if it doesn't."""
        t = F.when(dx != 0, F.least(F.greatest((x - F.col("ax")) / F.when(dx != 0, dx), F.lit(0.0)), F.lit(1.0)))
        return F.col("ay") + F.coalesce(t, F.lit(level)) * (F.col("by") - F.col("ay"))

    columns = network.withColumn("cx", F.explode(F.sequence(
        cell(F.least("ax", "bx")) - 1, cell(F.greatest("ax", "bx")) + 1)))
    left, right = y_at((F.col("cx") - 1) * cell_m, 0.0), y_at((F.col("cx") + 2) * cell_m, 1.0)
    return columns.withColumn("cy", F.explode(F.sequence(
        cell(F.least(left, right)) - 1, cell(F.greatest(left, right)) + 1)))


def snap_positions(points: DataFrame, network: DataFrame, max_offset_m: float = 100.0) -> DataFrame:
    """Nearest segment within ``max_offset_m`` of each position (or none).

    ``points`` needs route, dir, lat, long and a unique ``point_id``. Adds
    segment, offset_m, snapped x and y in metres, and the position along
    the segment (``along_m``).
    """
    cell = float(max_offset_m)
    # One row per route and direction.
    middle = network.groupBy("route", "dir").agg(F.first("ref_lat").alias("ref_lat"))
    probes = (points.join(middle, ["route", "dir"])
              .select("point_id", "route", "dir", _x(F.col("long"), F.col("ref_lat")).alias("px"),
                      _y(F.col("lat")).alias("py"))
              .withColumn("cx", F.floor(F.col("px") / cell)).withColumn("cy", F.floor(F.col("py") / cell)))
    cand = probes.join(segment_cells(network.drop("ref_lat"), cell), ["route", "dir", "cx", "cy"])
    vx, vy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, ((F.col("px") - F.col("ax")) * vx + (F.col("py") - F.col("ay")) * vy) / len2) \
        .otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    sx, sy = F.col("ax") + t * vx, F.col("ay") + t * vy
    scored = cand.select(
        "point_id", "segment",
        F.sqrt((F.col("px") - sx) ** 2 + (F.col("py") - sy) ** 2).alias("offset_m"),
        sx.alias("sx"), sy.alias("sy"), (t * F.col("length_m")).alias("along_m"))
    best = (scored.where(F.col("offset_m") <= max_offset_m)
            .groupBy("point_id")
            .agg(F.min(F.struct("offset_m", "segment", "sx", "sy", "along_m")).alias("_b"))
            .select("point_id", "_b.*"))
    return points.join(best, "point_id", "left")


def map_matching(events: DataFrame, network: DataFrame | None = None, max_offset_m: float = 100.0) -> DataFrame:
    """Per journey: positions matched, offsets, raw and matched distance, and the segment path.

    Without a ``network``, one is derived from the arrivals.

    Position reports at (0, 0) are invalid fixes and are left out. Distance
    along the path is the sum of straight steps between consecutive snapped
    positions, in metres; the path lists segments in the order the journey
    entered them.
    """
    network = checkpointed(route_network(events) if network is None else network)
    # Positions and their snapped form each feed two branches; both are
    # checkpointed so the scan, the de-duplication and the matching run once.
    valid_fix = (F.col("lat").isNotNull() & F.col("long").isNotNull()
                 & ~((F.col("lat") == 0.0) & (F.col("long") == 0.0)))
    points = checkpointed(
        journeys(events).where((F.col("event_type") == "VP") & valid_fix)
        .select(*JOURNEY_KEYS, "tst", "lat", "long").distinct()
        .withColumn("point_id", F.monotonically_increasing_id()))  # unique, and fixed by the checkpoint
    snapped = snap_positions(points, network, max_offset_m)
    w = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst", "lat", "long")
    before_lat, before_long = F.lag("lat").over(w), F.lag("long").over(w)
    between = (F.col("lat") + before_lat) / 2
    steps = checkpointed(snapped.withColumn("_raw", F.sqrt(
        (_x(F.col("long"), between) - _x(before_long, between)) ** 2 + (_y(F.col("lat")) - _y(before_lat)) ** 2)))
    matched = steps.where(F.col("segment").isNotNull())
    wm = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst", "lat", "long")
    matched = (matched
               .withColumn("_step", F.sqrt((F.col("sx") - F.lag("sx").over(wm)) ** 2
                                           + (F.col("sy") - F.lag("sy").over(wm)) ** 2))
               .withColumn("_enter", F.when(F.lag("segment").over(wm).isNull()
                                            | (F.lag("segment").over(wm) != F.col("segment")),
                                            F.struct("tst", "segment"))))
    per_match = (matched.groupBy(*JOURNEY_KEYS)
                 .agg(F.count(F.lit(1)).alias("n_matched"),
                      F.avg("offset_m").alias("mean_offset_m"),
                      F.coalesce(F.sum("_step"), F.lit(0.0)).alias("matched_distance_m"),
                      F.transform(F.array_sort(F.collect_list("_enter")), lambda s: s["segment"])
                      .alias("path")))
    per_all = (steps.groupBy(*JOURNEY_KEYS)
               .agg(F.count(F.lit(1)).alias("n_points"),
                    F.coalesce(F.sum("_raw"), F.lit(0.0)).alias("raw_distance_m")))
    return (per_all.join(per_match, JOURNEY_KEYS, "left")
            .select(*JOURNEY_KEYS, "n_points",
                    F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
                    "mean_offset_m", "raw_distance_m",
                    F.coalesce("matched_distance_m", F.lit(0.0)).alias("matched_distance_m"),
                    F.coalesce("path", F.array().cast("array<string>")).alias("path")))
