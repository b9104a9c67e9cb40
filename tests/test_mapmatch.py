"""Map matching: the grid search finds the same nearest segment as a search over all segments."""
import math

from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake.operators import mapmatch as MM

M = MM.METRES_PER_DEGREE


def _xy(lat, lon, ref_lat):
    return lon * math.cos(math.radians(ref_lat)) * M, lat * M


def _great_circle(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def _nearest(px, py, segs, limit):
    best = None
    for s in segs:
        vx, vy = s["bx"] - s["ax"], s["by"] - s["ay"]
        l2 = vx * vx + vy * vy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - s["ax"]) * vx + (py - s["ay"]) * vy) / l2))
        d = math.hypot(px - (s["ax"] + t * vx), py - (s["ay"] + t * vy))
        if d <= limit and (best is None or d < best):
            best = d
    return best


def test_grid_search_equals_full_search(spark):
    events = spark.read.parquet(f"{data_folder('sf0.01')}/hfp_events.parquet")
    network = MM.route_network(events).cache()
    segs = {}
    for r in network.collect():
        segs.setdefault((r.route, r.dir), []).append(r.asDict())
    points = (events.where((F.col("event_type") == "VP") & F.col("lat").isNotNull()
                           & F.col("long").isNotNull() & F.col("route").isNotNull() & F.col("dir").isNotNull())
              .select("route", "dir", "lat", "long").distinct()
              .withColumn("point_id", F.xxhash64("route", "dir", "lat", "long")))
    got = {r.point_id: r for r in MM.snap_positions(points, network, 100.0).collect()}
    assert got
    for r in got.values():
        own = segs.get((r.route, r.dir), [])
        px, py = _xy(r.lat, r.long, own[0]["ref_lat"] if own else 0.0)
        want = _nearest(px, py, own, 100.0)
        if want is None:
            assert r.offset_m is None
        else:
            assert r.offset_m is not None and abs(r.offset_m - want) < 1e-6


def test_made_up_line(spark):
    # A made-up straight route: two stops 1 km apart, positions beside it.
    seg = spark.createDataFrame([("R", 1, "1-2", 0.0, 0.0, 1000.0, 0.0, 1000.0, 0.0)],
                                "route string, dir int, segment string, ax double, ay double, bx double, by double, length_m double, ref_lat double")
    pts = spark.createDataFrame(
        [(1, "R", 1, 30.0 / M, 500.0 / M), (2, "R", 1, -150.0 / M, 200.0 / M), (3, "R", 1, 10.0 / M, 1050.0 / M)],
        "point_id int, route string, dir int, lat double, long double")
    got = {r.point_id: r for r in MM.snap_positions(pts, seg, 100.0).collect()}
    assert abs(got[1].offset_m - 30.0) < 0.01 and abs(got[1].along_m - 500.0) < 0.5
    assert got[2].segment is None
    assert abs(got[3].offset_m - math.hypot(10.0, 50.0)) < 0.5 and abs(got[3].along_m - 1000.0) < 1e-6


def test_distances_match_great_circles(spark):
    # Made-up journeys near 60 N, 25 E that drive 1 km north, east, north-east and north-west between two stops.
    ends = {"N": (0.009, 0.0), "E": (0.0, 0.018), "NE": (0.009, 0.018), "NW": (0.009, -0.018)}
    rows = []
    for route, (dlat, dlon) in ends.items():
        for i in range(11):
            kind, stop = ("ARS", i // 10 + 1) if i in (0, 10) else ("VP", None)
            for k in {kind, "VP"}:
                rows.append((1709596800000.0, route, 1, "08:00", "1/1", k, stop if k == "ARS" else None,
                             1709625600000.0 + i * 1000, 60.2 + dlat * i / 10, 24.95 + dlon * i / 10))
    events = spark.createDataFrame(rows, "oday double, route string, dir int, start string, unique_vehicle_id string, "
                                         "event_type string, stop int, tst double, lat double, long double")
    got = {r.route: r for r in MM.map_matching(events).collect()}
    for route, (dlat, dlon) in ends.items():
        want = _great_circle((60.2, 24.95), (60.2 + dlat, 24.95 + dlon))
        assert abs(got[route].raw_distance_m / want - 1) < 0.005
        assert abs(got[route].matched_distance_m / want - 1) < 0.005


def test_long_segments_are_registered_along_their_line(spark):
    seg = spark.createDataFrame([("R", 1, 0.0, 0.0, 20_000.0, 20_000.0)],
                                "route string, dir int, ax double, ay double, bx double, by double")
    assert MM.segment_cells(seg, 100.0).count() < 2_000


def test_most_positions_lie_on_the_published_network(spark):
    # About a fifth of the journeys drive a line that isn't published.
    from fleetlake import jobs
    got = jobs.map_matching(spark, data_folder("sf0.01")).agg(
        F.sum("n_matched"), F.sum("n_points"), F.median("mean_offset_m")).first()
    assert got[0] / got[1] > 0.6 and got[2] < 30


def test_same_pieces_of_variants_count_once(spark):
    # Made-up network: two variants share a piece that runs 0.01 degrees north.
    rows = [(7, "R", 1, 60.0, 25.0, 60.01, 25.0), (3, "R", 1, 60.0, 25.0, 60.01, 25.0), (9, "R", 1, 60.01, 25.0, 60.02, 25.0)]
    segments = spark.createDataFrame(rows, "segment_id long, route string, dir int, from_lat double, from_long double, "
                                           "to_lat double, to_long double")
    got = {r.segment: r.length_m for r in MM.published_network(segments).collect()}
    assert set(got) == {"3", "9"} and all(abs(m - 1112) < 2 for m in got.values())
