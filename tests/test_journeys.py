"""Journey reconstruction: every placeable event lands in exactly one journey."""
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake.operators import journeys, quality


def test_every_event_assigned_once(spark):
    events = spark.read.parquet(f"{data_folder('odd')}/hfp_events.parquet")
    a = journeys.assign_journeys(events)
    dedup = quality.dedup_events(events)
    assert a.count() == dedup.count()
    keyed = a.where(F.col("uuid").isNotNull())
    assert keyed.select("uuid").distinct().count() == keyed.count()
    placeable = dedup.where(F.col("unique_vehicle_id").isNotNull() & F.col("tst").isNotNull()
                            & ~F.isnan("tst")).count()
    assigned = a.where(F.col("assigned_by").isNotNull()).count()
    own_keys = a.where(F.col("assigned_by") == "keys").count()
    assert own_keys <= assigned <= placeable


def test_complete_events_keep_their_keys(spark):
    # Made-up events of one vehicle: two journeys and one event lacking its direction.
    rows = [
        ("u1", "f/2024-03-05-08.csv", 1709625600000.0, "1/1", "VP", 1709596800000.0, "10", 1, "08:00"),
        ("u2", "f/2024-03-05-08.csv", 1709625660000.0, "1/1", "VP", 1709596800000.0, "10", None, "08:00"),
        ("u3", "f/2024-03-05-09.csv", 1709629200000.0, "1/1", "VP", 1709596800000.0, "10", 2, "09:00"),
        ("u3", "f/2024-03-05-10.csv", 1709629200000.0, "1/1", "VP", 1709596800000.0, "10", 2, "09:00"),
        ("u4", "f/2024-03-05-09.csv", None, "1/1", "VP", 1709596800000.0, "10", 2, "09:00"),
    ]
    df = spark.createDataFrame(rows, "uuid string, source_file string, tst double, unique_vehicle_id string, "
                                     "event_type string, oday double, route string, dir int, start string")
    got = {r.uuid: r for r in journeys.assign_journeys(df).collect()}
    assert set(got) == {"u1", "u2", "u3", "u4"}
    assert got["u1"].assigned_by == "keys" and got["u1"].dir == 1
    assert got["u2"].assigned_by == "carried_forward" and got["u2"].journey_id == got["u1"].journey_id
    assert got["u3"].source_file.endswith("09.csv")
    assert got["u4"].journey_id is None
    summary = {r.start: r for r in journeys.journey_reconstruction(df).collect()}
    assert summary["08:00"].n_events == 2 and summary["08:00"].n_carried == 1
    assert summary["09:00"].n_events == 1


def test_events_never_join_a_journey_they_contradict(spark):
    # Made-up events around a change of journey at 09:00; two lack their start, one of them says its direction.
    rows = [("a", 0, 1, "08:00"), ("b", 50, None, None), ("c", 55, 1, None), ("d", 60, 2, "09:00"), ("e", 61, 3, None)]
    df = spark.createDataFrame(
        [(u, "f.csv", 1709625600000.0 + 1000 * t, "1/1", "VP", 1709596800000.0, "10", d, s) for u, t, d, s in rows],
        "uuid string, source_file string, tst double, unique_vehicle_id string, event_type string, "
        "oday double, route string, dir int, start string")
    got = {r.uuid: (r.assigned_by, r.start) for r in journeys.assign_journeys(df).collect()}
    assert got == {"a": ("keys", "08:00"), "b": ("carried_back", "09:00"), "c": ("carried_forward", "08:00"),
                   "d": ("keys", "09:00"), "e": (None, None)}
