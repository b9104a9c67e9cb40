"""Approximate reports stay within their error bounds; plans stay on the JVM and pruned."""
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake import jobs
from fleetlake.operators import fleet
from fleetlake.operators.filters import not_null_or_nan


def test_approx_distinct_within_bound(spark):
    folder = data_folder("sf0.01")
    exact = {(r.route, r.oday): r.n_vehicles for r in jobs.distinct_vehicles_per_route_day(spark, folder).collect()}
    approx = {(r.route, r.oday): r.n_vehicles_approx for r in jobs.approx_distinct_vehicles(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 10 else 0.1 * n)


@pytest.mark.parametrize("job,col,qs", [
    ("speed_quantiles_approx", "spd", [("p50", 0.5), ("p90", 0.9)]),
])
def test_speed_quantile_ranks(spark, job, col, qs):
    folder = data_folder("sf0.01")
    ev = spark.read.parquet(f"{folder}/hfp_events.parquet")
    vals = {}
    for r in (ev.where((F.col("event_type") == "VP") & F.col("route").isNotNull() & F.col("dir").isNotNull()
                       & not_null_or_nan("spd") & (F.col("spd") >= 0))
              .groupBy("route", "dir").agg(F.sort_array(F.collect_list("spd")).alias("v")).collect()):
        vals[(r.route, r.dir)] = r.v
    for r in getattr(jobs, job)(spark, folder).collect():
        v = vals[(r.route, r.dir)]
        assert r.n == len(v)
        for name, q in qs:
            target = math.ceil(q * len(v))
            lo = sum(1 for x in v if x < r[name]) + 1
            hi = sum(1 for x in v if x <= r[name])
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_lag_quantile_ranks(spark):
    folder = data_folder("sf0.01")
    ev = spark.read.parquet(f"{folder}/hfp_events.parquet")
    lags = fleet._lags(ev)
    vals = {(r.feed, r.dump_date): r.v for r in
            lags.groupBy("feed", "dump_date").agg(F.sort_array(F.collect_list("lag_ms")).alias("v")).collect()}
    for r in jobs.reception_lag_quantiles(spark, folder).collect():
        v = vals[(r.feed, r.dump_date)]
        for name, q in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            target = math.ceil(q * len(v))
            lo = sum(1 for x in v if x < r[name]) + 1
            hi = sum(1 for x in v if x <= r[name])
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_extract_rows", "journey_summary", "vehicle_sessions",
                                  "raw_scan", "parse_problems", "repeated_rows", "dedup_events"])
def test_no_python_in_plans(spark, name):
    folder = data_folder("sf0.001")
    fn = getattr(jobs, name)
    if name == "dedup_events":
        from fleetlake.operators.quality import dedup_events
        df = dedup_events(spark.read.parquet(f"{folder}/hfp_events.parquet"))
    else:
        df = fn(spark, folder)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_extract_scan_is_pruned_and_filtered(spark):
    df = jobs.daily_extract_rows(spark, data_folder("sf0.001"))
    plan = _plan(df)
    assert "StringContains(source_file,/2024-03-05-)" in plan
    root = spark.read.parquet(f"{data_folder('sf0.01')}/source_blobs.parquet").first().storage_url
    one_region = jobs.union_dumps(spark, data_folder("sf0.01"), storage_root=root)
    assert "In(source_file" in one_region._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "hfp_events" in line][0]
    assert "headsign" not in scan and "uuid" not in scan


READ_ONLY_JOBS = [
    "raw_scan", "subset_scan", "parse_problems", "filter_routes", "filter_event_types",
    "drop_missing_keys", "project_columns", "millis_to_timestamp", "millis_to_date",
    "cast_datetime_columns", "format_datetime_columns", "null_key_report", "event_type_anomalies",
    "feed_mismatch", "timestamp_consistency", "coordinate_validation", "repeated_rows",
    "redelivered_events", "late_rows", "route_catalog", "hourly_volume", "cross_date_groups",
    "vehicle_day_summary", "journey_summary", "stop_event_counts", "headways", "dwell_times",
    "speed_stats_route_hour", "speed_quantiles_approx", "occupancy_by_route_day", "positions_in_bbox",
    "distinct_vehicles_per_route_day", "approx_distinct_vehicles", "operator_daily_report",
    "position_gaps", "vehicle_sessions", "route_day_event_mix", "delay_stats_by_route",
    "reception_lag_stats", "reception_lag_quantiles", "latest_vehicle_position",
    "journey_reconstruction", "map_matching", "request_validation", "hourly_manifest",
    "multi_feed_manifest", "manifest_availability", "ingest_plan", "missing_dump_report",
    "stray_blobs", "dump_publication_delay", "archive_integrity", "stale_archive_files", "union_dumps", "run_counts",
    "group_keys", "group_output_names",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_pairing_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_rows_follow_value_equality(spark):
    from fleetlake.operators import quality
    # Made-up rows: equal values (signed zero, NaN, nulls) and one row with nulls in swapped places.
    rows = [("f", "u1", -0.0, float("nan"), None, 1), ("f", "u1", 0.0, float("nan"), None, 1),
            ("f", "u2", 1.0, None, 1, None), ("f", "u2", 1.0, None, None, 1)]
    df = spark.createDataFrame(rows, "source_file string, uuid string, a double, b double, c int, d int")
    got = {(r.source_file, r.uuid): r.copies for r in quality.repeated_rows(df).collect()}
    assert got == {("f", "u1"): 2}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_fingerprint_and_exact_grouping_agree(spark, sf):
    from fleetlake.operators import quality
    events = spark.read.parquet(f"{data_folder(sf)}/hfp_events.parquet")
    fast = sorted(map(tuple, quality.repeated_rows(events).collect()), key=repr)
    exact = sorted(map(tuple, quality.repeated_rows(events, exact=True).collect()), key=repr)
    assert fast == exact
