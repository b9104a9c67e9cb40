"""Predicted arrivals: the error on the latest day, and journeys unlike any before."""
import statistics

import pytest

from conftest import data_folder
from fleetlake import jobs
from fleetlake.operators import arrivals


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_error_is_at_most_half_of_the_medians(spark, sf):
    rows = jobs.arrival_prediction(spark, data_folder(sf)).collect()
    events = spark.read.parquet(f"{data_folder(sf)}/hfp_events.parquet")
    past = [r.travel_s for r in arrivals.stop_arrivals(events).collect() if r.oday < rows[0].oday]
    median = statistics.median(past)
    assert len(rows) >= 30 and len({r.oday for r in rows}) == 1
    error = sum(abs(r.travel_s - r.predicted_s) for r in rows)
    assert error <= 0.5 * sum(abs(r.travel_s - median) for r in rows)


def test_unseen_routes_and_first_days(spark):
    # Made-up journeys: one metre takes 0.2 s on the first day; the next day brings another route, and odd starts.
    def journey(day, route, start, metres):
        return [(86_400_000.0 * day, route, 1, start, "1/1", s, t, 86_400_000.0 * day + 200 * m, m)
                for s, t, m in ((None, "VP", 0), (1, "ARS", metres), (1, "ARS", metres + 50), (2, "DEP", metres + 9))]

    schema = ("oday double, route string, dir int, start string, unique_vehicle_id string, stop int, "
              "event_type string, tst double, odo int")
    first = journey(1, "10", "08:00", 1000)
    rows = arrivals.predict_arrivals(spark.createDataFrame(first + journey(2, "99", "soon", 500), schema)).collect()
    assert [(r.stop, r.distance_m, r.travel_s, round(r.predicted_s, 6)) for r in rows] == [(1, 500, 100.0, 100.0)]
    assert arrivals.predict_arrivals(spark.createDataFrame(first, schema)).first().predicted_s == 1000 * arrivals.FIRST_PACE
    assert arrivals.predict_arrivals(spark.createDataFrame([], schema)).count() == 0
