"""Detours: the grid misses no piece of line at any latitude, and runs end where a vehicle is back on its line."""
import math
import random

from fleetlake.operators.detours import detours

EVENTS = "oday double, route string, dir int, start string, unique_vehicle_id string, tst double, lat double, long double"
LINES = "segment_id long, route string, dir int, from_lat double, from_long double, to_lat double, to_long double"


def _metres(lat, long, a_lat, a_long, b_lat, b_long):
    """Distance by trying many points of the piece, for comparison."""
    east = 111_195 * math.cos(math.radians(lat))
    return min(math.hypot((a_long + i / 2000 * (b_long - a_long) - long) * east,
                          (a_lat + i / 2000 * (b_lat - a_lat) - lat) * 111_195) for i in range(2001))


def test_grid_finds_every_piece_within_reach(spark):
    rng = random.Random(5)
    lines, events, want = [], [], set()
    for n in range(300):
        lat, long = rng.choice([-70.0, -33.9, 0.0, 45.0, 60.2, 80.0]), rng.uniform(-179, 179)
        line = (lat, long, lat + rng.uniform(-0.01, 0.01), long + rng.choice([0, rng.uniform(-0.02, 0.02)]))
        at = rng.random()
        place = (lat + at * (line[2] - lat) + rng.uniform(-0.0015, 0.0015),
                 long + at * (line[3] - long) + rng.uniform(-0.0015, 0.0015))
        distance = _metres(*place, *line)
        if abs(distance - 100) < 1:
            continue
        lines.append((n, str(n), 1, *line))
        events += [(0.0, str(n), 1, "08:00", "1/1", t, *place) for t in (0.0, 60_000.0)]
        if distance > 100:
            want.add(str(n))
    rows = detours(spark.createDataFrame(events, EVENTS), spark.createDataFrame(lines, LINES)).collect()
    assert {r.route for r in rows} == want and 50 < len(want) < 250
    assert all(r.n_positions == 2 and r.whole_journey for r in rows)


def test_runs_of_a_journey(spark):
    line = spark.createDataFrame([(1, "10", 1, 60.0, 25.0, 60.1, 25.0)], LINES)
    longs = [25.0, 25.1, 25.1, 25.0, 25.1, 25.0, 25.1, 25.1, 25.1]
    events = [(0.0, "10", 1, "08:00", "1/1", 30_000.0 * i, 60.05, x) for i, x in enumerate(longs)]
    rows = detours(spark.createDataFrame(events * 2, EVENTS), line).collect()
    assert [(r.n_positions, (r.off_to - r.off_from).seconds, r.whole_journey) for r in rows] == [(3, 60, False)]
    unlisted = detours(spark.createDataFrame(events, EVENTS), line.where("false")).collect()
    assert [(r.n_positions, r.whole_journey) for r in unlisted] == [(9, True)]
