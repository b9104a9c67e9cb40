"""Detours: where and when vehicles leave the published line of their route.

Positions look only at the pieces of line in their own grid cell. Cells are
fixed in degrees, and a piece is entered in every cell from which it can be
within reach, so no route needs a scale of its own and no piece is missed.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import sql_fragments as Q
from fleetlake.functions.datetimes import millis_to_timestamp_col
from fleetlake.operators.filters import not_null_or_nan
from fleetlake.operators.fleet import JOURNEY_KEYS, journeys
from fleetlake.operators.mapmatch import METRES_PER_DEGREE
from fleetlake.storage import checkpointed

OFF_ROUTE_M = 100.0
SHORTEST_S = 60.0
ENDS = ["from_lat", "from_long", "to_lat", "to_long"]


def journey_positions(events: DataFrame) -> DataFrame:
    """One valid position per journey and time: the smallest latitude, then longitude."""
    valid = not_null_or_nan("lat") & not_null_or_nan("long") & ~((F.col("lat") == 0) & (F.col("long") == 0))
    return (journeys(events).where(valid).groupBy(*JOURNEY_KEYS, "tst")
            .agg(F.min(F.struct("lat", "long")).alias("at")).select(*JOURNEY_KEYS, "tst", "at.*"))


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def line_cells(segments: DataFrame, reach_m: float) -> DataFrame:
    """Pieces of line, each once per cell (``row``, ``col``) with any point within ``reach_m`` of it.

    Rows are twice the reach high, columns twice as wide in degrees. In each row
    only the part of a piece that is within reach of the row counts.
    """
    reach = reach_m * 1.001 / METRES_PER_DEGREE
    height, width = 2 * reach, 4 * reach
    rows = segments.select("route", "dir", *ENDS).distinct().withColumn("row", F.explode(F.sequence(
        _cell(F.least("from_lat", "to_lat") - reach, height), _cell(F.greatest("from_lat", "to_lat") + reach, height))))
    climb = F.col("to_lat") - F.col("from_lat")

    def long_at(lat: Column, level: float) -> Column:
        """Longitude where the piece passes a latitude; that of the nearer end if it doesn't."""
        share = F.when(climb != 0, F.least(F.greatest((lat - F.col("from_lat")) / F.when(climb != 0, climb), F.lit(0.0)), F.lit(1.0)))
        return F.col("from_long") + F.coalesce(share, F.lit(level)) * (F.col("to_long") - F.col("from_long"))

    south, north = F.col("row") * height, (F.col("row") + 1) * height
    one, other = long_at(south - reach, 0.0), long_at(north + reach, 1.0)
    # Degrees of longitude are shortest at the row's edge nearer to a pole; no line runs beyond 89 degrees.
    sideways = reach / F.cos(F.radians(F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(89.0))))
    return rows.withColumn("col", F.explode(F.sequence(
        _cell(F.least(one, other) - sideways, width), _cell(F.greatest(one, other) + sideways, width))))


def distance_m(lat: Column, long: Column) -> Column:
    """Metres from a position to the piece of line in ``ENDS``, on a flat map with the position's scale."""
    east = METRES_PER_DEGREE * F.cos(F.radians(lat))
    ax, ay = (F.col("from_long") - long) * east, (F.col("from_lat") - lat) * METRES_PER_DEGREE
    dx, dy = (F.col("to_long") - F.col("from_long")) * east, (F.col("to_lat") - F.col("from_lat")) * METRES_PER_DEGREE
    square = dx * dx + dy * dy
    share = F.when(square > 0, F.least(F.greatest(-(ax * dx + ay * dy) / F.when(square > 0, square), F.lit(0.0)), F.lit(1.0)))
    share = F.coalesce(share, F.lit(0.0))
    return F.hypot(ax + share * dx, ay + share * dy)


def detours(events: DataFrame, segments: DataFrame, off_route_m: float = OFF_ROUTE_M,
            shortest_s: float = SHORTEST_S) -> DataFrame:
    """Longest runs of a journey's positions that are all farther than ``off_route_m`` from its route's line.

    ``segments`` is the published network. Columns: the journey, ``off_from``
    and ``off_to`` (at least ``shortest_s`` apart), ``n_positions``, and
    ``whole_journey``, true if the journey was never seen on its line.
    """
    lines = line_cells(segments, off_route_m)
    height = 2 * off_route_m * 1.001 / METRES_PER_DEGREE
    positions = checkpointed(journey_positions(events).withColumn("row", _cell(F.col("lat"), height))
                             .withColumn("col", _cell(F.col("long"), 2 * height)))
    cell = ["route", "dir", "row", "col"]
    p, q = positions.alias("p"), lines.alias("q")
    near = distance_m(F.col("p.lat"), F.col("p.long")) <= off_route_m
    for c in cell:
        near &= F.col(f"p.{c}") == F.col(f"q.{c}")
    # Both joins end the search for a position at the first piece within reach.
    seen = (p.join(q, near, "left_semi").select(*JOURNEY_KEYS, "tst", F.lit(False).alias("off"))
            .unionByName(p.join(q, near, "left_anti").select(*JOURNEY_KEYS, "tst", F.lit(True).alias("off"))))
    in_order = Window.partitionBy(*JOURNEY_KEYS).orderBy("tst")
    turned = F.col("off") != F.lag("off").over(in_order)
    runs = (seen.withColumn("turned", turned.cast("int"))
            .withColumn("run", F.coalesce(F.sum("turned").over(in_order), F.lit(0)))
            .groupBy(*JOURNEY_KEYS, "run", "off")
            .agg(F.min("tst").alias("t0"), F.max("tst").alias("t1"), F.count("*").alias("n_positions")))
    only = F.count("*").over(Window.partitionBy(*JOURNEY_KEYS)) == 1
    return (runs.withColumn("whole_journey", only).where(F.col("off") & (F.col("t1") - F.col("t0") >= shortest_s * 1000))
            .select(*JOURNEY_KEYS, millis_to_timestamp_col("t0").alias("off_from"),
                    millis_to_timestamp_col("t1").alias("off_to"), "n_positions", "whole_journey"))


# Every position against every piece of its route, as DuckDB SQL; for small tables.
_KEYS = ", ".join(JOURNEY_KEYS)
DETOURS_SQL = f"""
WITH v AS (
  SELECT {Q.ms_date('oday')} AS oday, route, dir, start, unique_vehicle_id, tst, lat, long FROM hfp_events
  WHERE {Q.valid('oday')} AND {Q.valid('tst')} AND {Q.valid('lat')} AND {Q.valid('long')} AND NOT (lat = 0 AND long = 0)
    AND route IS NOT NULL AND dir IS NOT NULL AND start IS NOT NULL AND unique_vehicle_id IS NOT NULL),
p AS (SELECT DISTINCT ON ({_KEYS}, tst) * FROM v ORDER BY lat, long),
flat AS (
  SELECT p.*, (from_long - long) * cos(radians(lat)) * {METRES_PER_DEGREE} AS x0, (from_lat - lat) * {METRES_PER_DEGREE} AS y0,
         (to_long - long) * cos(radians(lat)) * {METRES_PER_DEGREE} AS x1, (to_lat - lat) * {METRES_PER_DEGREE} AS y1
  FROM p LEFT JOIN route_segments USING (route, dir)),
foot AS (
  SELECT *, coalesce(greatest(0, least(1, (x0 * (x0 - x1) + y0 * (y0 - y1))
                                          / nullif((x0 - x1) ** 2 + (y0 - y1) ** 2, 0))), 0) AS s FROM flat),
seen AS (
  SELECT {_KEYS}, tst,
         coalesce(min(sqrt((x0 + s * (x1 - x0)) ** 2 + (y0 + s * (y1 - y0)) ** 2)) > {OFF_ROUTE_M}, true) AS off
  FROM foot GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY tst)
            - row_number() OVER (PARTITION BY {_KEYS}, off ORDER BY tst) AS run,
         bool_and(off) OVER (PARTITION BY {_KEYS}) AS whole_journey
  FROM seen)
SELECT {_KEYS}, {Q.ms_ts('min(tst)')} AS off_from, {Q.ms_ts('max(tst)')} AS off_to, count(*) AS n_positions, whole_journey
FROM numbered WHERE off GROUP BY {_KEYS}, run, whole_journey HAVING max(tst) - min(tst) >= {SHORTEST_S * 1000}
"""
