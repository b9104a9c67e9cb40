"""Fastest trips on made-up journeys: transfers, waiting, ties and the longest duration."""
from fleetlake.operators.trips import fastest_trips

SCHEMA = ("oday double, route string, dir int, start string, unique_vehicle_id string, stop int, event_type string, "
          "tst double, dl int")


def _journey(route, *calls):
    """Calls as (stop, event type, minute)."""
    return [(0.0, route, 1, "08:00", "1/1", stop, kind, minute * 60_000.0, None) for stop, kind, minute in calls]


def test_transfers_and_limits(spark):
    events = (_journey("a", (1, "DEP", 0), (2, "ARS", 5), (2, "DEP", 6), (3, "ARS", 20))
              + _journey("b", (2, "DEP", 5), (4, "ARS", 8))    # leaves as the first vehicle arrives
              + _journey("c", (4, "DEP", 9), (3, "ARS", 20))   # as soon as staying on board, with more transfers
              + _journey("d", (3, "DEP", 25), (5, "ARS", 30))  # exactly half an hour from stop 1
              + _journey("e", (5, "DEP", 30), (6, "ARS", 31))  # a minute too late from stop 1
              + _journey("f", (7, "ARS", 3), (7, "DEP", 3), (7, "ARS", 4), (8, "ARS", 3)))  # goes nowhere later
    got = {(r.from_stop, r.to_stop): (r.fastest_s / 60, r.n_transfers)
           for r in fastest_trips(spark.createDataFrame(events * 2, SCHEMA)).collect()}
    assert got == {
        (1, 2): (5, 0), (1, 3): (20, 0), (1, 4): (8, 1), (1, 5): (30, 1),
        (2, 3): (14, 0), (2, 4): (3, 0), (2, 5): (24, 1), (2, 6): (25, 2),
        (3, 5): (5, 0), (3, 6): (6, 1), (4, 3): (11, 0), (4, 5): (21, 1), (4, 6): (22, 2), (5, 6): (1, 0)}


def test_no_events(spark):
    assert fastest_trips(spark.createDataFrame([], SCHEMA)).count() == 0
