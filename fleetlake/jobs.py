"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the parquet tables it needs from ``folder`` and returns a
DataFrame; jobs that produce files write them below the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what was written,
read back. Parameters have defaults so each job runs as it stands:

* without a storage root, a job covers every region that ``source_blobs`` lists;
* the archive directory is the folder holding the ``archive_files`` dumps;
* the extract date defaults to ``DEFAULT_DATE``.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import sql_fragments as Q
from fleetlake.functions import dumps as D
from fleetlake.functions import datetimes as DT
from fleetlake.operators import (arrivals, detours as off_route, filters, fleet, journeys, latest, mapmatch, quality,
                                 timetable, trips)
from fleetlake.plans import extract as X
from fleetlake.plans import history as H
from fleetlake.plans import ingest as I
from fleetlake.plans import requests as R
from fleetlake.plans import manifest as M
from fleetlake.schema import DEFAULT_EVENT_TYPES, DEFAULT_ROUTES, EXTRACT_COLUMNS
from fleetlake.sinks import csv as sinks
from fleetlake.sources import dump_text
from fleetlake.sources.tables import read_table
from fleetlake.storage import checkpointed, new_output_dir
from fleetlake.streaming import jobs as S

DEFAULT_DATE = "2024-03-05"
# Dump text is kept for the most recent date only.
DEFAULT_TEXT_DATE = "2024-03-10"
DEFAULT_DATE_RANGE = ("2024-03-04", "2024-03-10")
# A box around the city centre and a morning window, for the positions query.
DEFAULT_BBOX = (60.15, 60.20, 24.90, 25.00)
DEFAULT_WINDOW = ("2024-03-05T04:00:00Z", "2024-03-05T10:00:00Z")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hfp_events")


def archive_dir(spark: SparkSession, folder: str) -> str:
    """The folder holding most archived dumps, from the archive listing."""
    parent = F.regexp_extract("file_path", r"^(.*)/[a-z]+_[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv(\.gz)?$", 1)
    row = (read_table(spark, folder, "archive_files").select(parent.alias("d"))
           .where(F.col("d") != "").groupBy("d").count()
           .orderBy(F.desc("count"), "d").first())
    if row is None:
        raise ValueError("the archive listing holds no dumps")
    return row[0]


def feeds(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Blob prefix and result prefix of every known feed: a short list that doesn't grow with the data."""
    return [tuple(r) for r in read_table(spark, folder, "feeds").select("blob_prefix", "result_prefix").collect()]


def first_requested_date(spark: SparkSession, folder: str) -> str:
    """The earliest valid date asked for in the requests table (one aggregated value)."""
    d = F.col("requested_date")
    row = (read_table(spark, folder, "extract_requests").where(D.is_valid_date_text(d))
           .agg(F.min(d)).first())
    if row is None or row[0] is None:
        raise ValueError("no valid extract request")
    return row[0]


# Scans -------------------------------------------------------------------

def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 44-column rows of all dump text; bad fields null, rows kept."""
    return dump_text.parse_lines(read_table(spark, folder, "dump_lines"))


def subset_scan(spark: SparkSession, folder: str,
                columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Dump text bound to all 44 positions, only the named columns returned."""
    return dump_text.parse_lines(read_table(spark, folder, "dump_lines"), columns=columns, keep=())


def parse_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed field and wrong field count in the dump text."""
    return dump_text.parse_problems(read_table(spark, folder, "dump_lines"))


# Filters, projections and conversions ------------------------------------

def filter_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Keep rows whose route equals a listed value exactly."""
    return filters.filter_routes(_events(spark, folder))


def filter_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Keep rows whose event_type equals a listed value exactly (case-sensitive)."""
    return filters.filter_event_types(_events(spark, folder))


def drop_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows lacking an operating day (null or NaN) or a direction."""
    return filters.drop_missing_keys(_events(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the named columns in the given order; names match case-sensitively."""
    return filters.project_columns(_events(spark, folder), EXTRACT_COLUMNS)


def millis_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Event and reception times as UTC timestamps next to the raw milliseconds."""
    e = _events(spark, folder).select("source_file", "uuid", "tst", "received_at")
    e = DT.millis_to_timestamp(DT.millis_to_timestamp(e, "tst", "tst_ts"), "received_at", "received_ts")
    return e.select("source_file", "uuid", "tst", "tst_ts", "received_ts")


def millis_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Operating day as a UTC date next to the raw milliseconds."""
    e = _events(spark, folder).select("source_file", "uuid", "oday")
    return DT.millis_to_date(e, "oday", "oday_date")


def cast_datetime_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the listed millisecond columns that exist into timestamps and dates."""
    return DT.cast_datetime_columns(_events(spark, folder))


def format_datetime_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Render every timestamp and every date column as text, chosen by type."""
    return DT.format_datetime_columns(DT.cast_datetime_columns(_events(spark, folder)))


# Quality reports -----------------------------------------------------------

def null_key_report(spark, folder):
    """Per dump: rows, and rows lacking operating day or direction, by reason."""
    return quality.null_key_report(_events(spark, folder))


def event_type_anomalies(spark, folder):
    """Event type values that an exact, case-sensitive filter would miss."""
    return quality.event_type_anomalies(_events(spark, folder))


def feed_mismatch(spark, folder):
    """Position rows in the other-event feed and other rows in the position feed."""
    return quality.feed_mismatch(_events(spark, folder))


def timestamp_consistency(spark, folder):
    """Per dump: seconds that disagree with milliseconds, and reception before the event."""
    return quality.timestamp_consistency(_events(spark, folder))


def coordinate_validation(spark, folder):
    """Per vehicle and operating day: positions missing, zero, outside a box, or not GPS."""
    return quality.coordinate_validation(_events(spark, folder))


def repeated_rows(spark, folder):
    """Rows that occur more than once identically within one dump."""
    return quality.repeated_rows(_events(spark, folder))


def redelivered_events(spark, folder):
    """Events (by uuid) delivered in two or more distinct dumps."""
    return quality.redelivered_events(_events(spark, folder))


def late_rows(spark, folder):
    """Per dump: events whose time lies before the start of the dump's hour."""
    return quality.late_rows(_events(spark, folder))


def route_catalog(spark, folder):
    """Every route value seen, with volume, vehicles, operating-day span and text anomalies."""
    return quality.route_catalog(_events(spark, folder))


def hourly_volume(spark, folder):
    """Rows per listed dump against the listed object size."""
    blobs = read_table(spark, folder, "source_blobs").where(F.col("blob_name").endswith(".csv"))
    counts = (_events(spark, folder).groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n")))
    joined = blobs.join(counts, blobs["blob_url"] == counts["source_file"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("blob_url", n.alias("n_rows"), "size_bytes",
                         F.when(n > 0, F.col("size_bytes") / n).cast("double").alias("bytes_per_row"))


def cross_date_groups(spark, folder):
    """Extract groups (oday, route, dir) fed by dumps of more than one date."""
    kept = _events(spark, folder).where(filters.extract_filter())
    return quality.cross_date_groups(kept)


def dedup_events(spark, folder):
    """De-duplicated event table, written to the shared folder and read back."""
    out = new_output_dir(spark, "dedup_events")
    quality.dedup_events(_events(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# Fleet reports -------------------------------------------------------------

def vehicle_day_summary(spark, folder):
    """Per vehicle and operating day: events, first and last time, odometer, routes, journeys."""
    return fleet.vehicle_day_summary(_events(spark, folder))


def journey_summary(spark, folder):
    """One row per journey with counts, time span, distance and mean speed."""
    return fleet.journey_summary(_events(spark, folder))


def stop_event_counts(spark, folder):
    """Arrivals, departures and door events per stop, route and operating day."""
    return fleet.stop_event_counts(_events(spark, folder))


def headways(spark, folder):
    """Time between consecutive arrivals at each stop of a route and direction."""
    return fleet.headways(_events(spark, folder))


def dwell_times(spark, folder):
    """Door-open time at stops, per route, direction, stop and UTC hour."""
    return fleet.dwell_times(_events(spark, folder))


def speed_stats_route_hour(spark, folder):
    """Speed statistics per route, direction and UTC hour of event time."""
    return fleet.speed_stats_route_hour(_events(spark, folder))


def speed_quantiles_approx(spark, folder):
    """Approximate median and 90th percentile of speed per route and direction."""
    return fleet.speed_quantiles_approx(_events(spark, folder))


def occupancy_by_route_day(spark, folder):
    """Share of reports marked full and mean occupancy per route and operating day."""
    return fleet.occupancy_by_route_day(_events(spark, folder))


def positions_in_bbox(spark, folder):
    """Positions inside a box (inclusive) with event time in the UTC window [t0, t1)."""
    lat0, lat1, lon0, lon1 = DEFAULT_BBOX
    return fleet.positions_in_bbox(_events(spark, folder), lat0, lat1, lon0, lon1, *DEFAULT_WINDOW)


def distinct_vehicles_per_route_day(spark, folder):
    """Exact number of distinct vehicles per route and operating day."""
    return fleet.distinct_vehicles_per_route_day(_events(spark, folder))


def approx_distinct_vehicles(spark, folder):
    """HyperLogLog++ estimate of distinct vehicles per route and operating day."""
    return fleet.approx_distinct_vehicles(_events(spark, folder))


def operator_daily_report(spark, folder):
    """Per operator and operating day: events, vehicles, journeys, rows without direction, VP rows."""
    return fleet.operator_daily_report(_events(spark, folder))


def position_gaps(spark, folder):
    """Silences longer than a threshold between a journey's consecutive position reports."""
    return fleet.position_gaps(_events(spark, folder))


def vehicle_sessions(spark, folder):
    """Activity sessions of each vehicle, split where reports fall silent for over ``gap_s``."""
    return fleet.vehicle_sessions(_events(spark, folder))


def route_day_event_mix(spark, folder):
    """Share of each canonical event type per route and operating day."""
    return fleet.route_day_event_mix(_events(spark, folder))


def delay_stats_by_route(spark, folder):
    """Schedule deviation statistics per route, direction and operating day."""
    return fleet.delay_stats_by_route(_events(spark, folder))


def reception_lag_stats(spark, folder):
    """Delivery delay (reception minus event time) per feed and dump date."""
    return fleet.reception_lag_stats(_events(spark, folder))


def reception_lag_quantiles(spark, folder):
    """Approximate 50th, 95th and 99th percentiles of delivery delay per feed and dump date."""
    return fleet.reception_lag_quantiles(_events(spark, folder))


def stop_visits(spark, folder):
    """When each journey reached and left each of its stops, and its delay there."""
    return timetable.stop_visits(_events(spark, folder))


def arrival_prediction(spark, folder):
    """Arrivals of the latest operating day, with travel times predicted from the days before."""
    return arrivals.predict_arrivals(_events(spark, folder))


def link_running_times(spark, folder):
    """Running times between neighbouring stops per route, direction and hour of day."""
    return timetable.link_running_times(_events(spark, folder))


def vehicle_turnarounds(spark, folder):
    """Time each vehicle has between two journeys, with the delay it brings and takes along."""
    return timetable.vehicle_turnarounds(_events(spark, folder))


def fastest_trips(spark, folder):
    """Fastest trip between any two stops within half an hour, transfers included."""
    return trips.fastest_trips(_events(spark, folder))


def detours(spark, folder):
    """Where and when vehicles left the published line of their route."""
    return off_route.detours(_events(spark, folder), read_table(spark, folder, "route_segments"))


def journey_reconstruction(spark, folder):
    """Journeys rebuilt from fragmented, late and re-delivered events."""
    return journeys.journey_reconstruction(_events(spark, folder))


def map_matching(spark, folder):
    """Journeys' positions snapped onto the published route network."""
    return mapmatch.map_matching(_events(spark, folder),
                                 mapmatch.published_network(read_table(spark, folder, "route_segments")))


def latest_vehicle_position(spark, folder, table_dir: str | None = None):
    """Upsert the events into a table of every vehicle's latest position; returns the table.

    Give the ``table_dir`` of an earlier run to update its table with a new
    batch of dumps; merging a batch again changes nothing.
    """
    table_dir = table_dir or new_output_dir(spark, "latest_vehicle_position")
    return latest.present_latest(S.upsert(table_dir, latest.merge_latest, _events(spark, folder)))


# Manifests and the archive --------------------------------------------------

def request_validation(spark, folder):
    """Each request with the first failing check as ``reason`` (null when valid)."""
    return M.request_validation(read_table(spark, folder, "extract_requests"))


def hourly_manifest(spark, folder):
    """24 hourly rows per request with a valid date, for its first feed pair."""
    return M.hourly_manifest(read_table(spark, folder, "extract_requests"))


def multi_feed_manifest(spark, folder):
    """Hourly manifests of every feed pair of every valid request, stacked.

    Requests whose prefix lists differ in length give no rows; a warning names them.
    """
    requests = read_table(spark, folder, "extract_requests")
    I.warn_of(M.request_validation(requests).where("reason = 'prefix_count_mismatch'"), "request_id",
              "requests have blob and result prefixes of different number")
    return M.multi_feed_manifest(requests)


def manifest_availability(spark, folder):
    """Manifest rows flagged for presence at the source and in the archive."""
    return M.manifest_availability(read_table(spark, folder, "extract_requests"),
                                   read_table(spark, folder, "source_blobs"),
                                   read_table(spark, folder, "archive_files"),
                                   archive_dir(spark, folder))


def ingest_plan(spark, folder):
    """Each manifest row as missing at the source, already held, or pending download."""
    return M.ingest_plan(read_table(spark, folder, "extract_requests"),
                         read_table(spark, folder, "source_blobs"),
                         read_table(spark, folder, "archive_files"),
                         archive_dir(spark, folder))


def missing_dump_report(spark, folder):
    """Hourly dumps missing at the source, per storage region, feed and date."""
    return M.missing_dump_report(read_table(spark, folder, "source_blobs"),
                                 [b for b, _ in feeds(spark, folder)], *DEFAULT_DATE_RANGE)


def dump_publication_delay(spark, folder):
    """Seconds between the end of each well-formed dump's hour and its last modification."""
    return M.dump_publication_delay(read_table(spark, folder, "source_blobs"))


def stray_blobs(spark, folder):
    """Objects in the dump store that are not well-formed hourly dumps."""
    return M.stray_blobs(read_table(spark, folder, "source_blobs"))


def archive_integrity(spark, folder):
    """Each archive file as good, empty, duplicate (held both plain and gzip) or stray."""
    return M.archive_integrity(read_table(spark, folder, "archive_files"), archive_dir(spark, folder))


def stale_archive_files(spark, folder, storage_root: str | None = None):
    """Archived dumps whose source object changed after the archive copy was made."""
    return M.stale_archive_files(read_table(spark, folder, "source_blobs"), read_table(spark, folder, "archive_files"),
                                 archive_dir(spark, folder), storage_root)


# The extract ----------------------------------------------------------------

def union_dumps(spark, folder, date: str = DEFAULT_DATE, storage_root: str | None = None,
                blob_prefixes: Sequence[str] = X.DEFAULT_BLOB_PREFIXES):
    """Every row of every listed hourly dump of a date, across feeds, repeats kept."""
    return X.available_dumps(_events(spark, folder), read_table(spark, folder, "source_blobs"), date,
                             storage_root, blob_prefixes)


def daily_extract_rows(spark, folder, date: str = DEFAULT_DATE,
                       routes: Sequence[str] = DEFAULT_ROUTES,
                       event_types: Sequence[str] = DEFAULT_EVENT_TYPES) -> DataFrame:
    """The extract rows of one date (not written)."""
    return X.extract_rows(union_dumps(spark, folder, date), routes, event_types)


def all_dates_extract(spark, folder) -> DataFrame:
    """The extract rows over every date and feed of the event table."""
    return X.extract_rows(_events(spark, folder))


def daily_extract(spark, folder, date: str = DEFAULT_DATE, storage_root: str | None = None,
                  blob_prefixes: Sequence[str] = X.DEFAULT_BLOB_PREFIXES,
                  routes: Sequence[str] = DEFAULT_ROUTES, event_types: Sequence[str] = DEFAULT_EVENT_TYPES,
                  output_dir: str | None = None):
    """Run the batch extract for a date: grouped gzip CSV written, rows read back.

    Runs that name the same ``output_dir`` append to its groups, and get back
    the rows of all of them. The per-file counts (available, rows read, rows
    kept, groups) are written beside the groups in ``_counts``, which readers
    of the output ignore.
    """
    out = output_dir or new_output_dir(spark, "daily_extract")
    X.run_daily_extract(_events(spark, folder), read_table(spark, folder, "source_blobs"), date, out, storage_root,
                        blob_prefixes, routes, event_types).write.mode("append").parquet(f"{out}/_counts")
    return sinks.read_groups(spark, out)


def run_counts(spark, folder, date: str = DEFAULT_DATE, storage_root: str | None = None):
    """Per manifest URL: available, rows read, rows kept and groups written."""
    return X.run_counts(_events(spark, folder), read_table(spark, folder, "source_blobs"), date, storage_root)


def group_keys(spark, folder):
    """Distinct output groups with their row counts, sorted by key."""
    return X.group_keys(all_dates_extract(spark, folder))


def group_output_names(spark, folder):
    """Each output group's file name from a template naming key columns."""
    return X.group_output_names(all_dates_extract(spark, folder))


def write_groups(spark, folder):
    """Write the all-dates extract grouped; one row per written group with its row count."""
    out = new_output_dir(spark, "write_groups")
    sinks.write_groups(all_dates_extract(spark, folder), out)
    return (sinks.read_groups(spark, out).groupBy("oday", "route", "dir")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def extract_readback(spark, folder):
    """Write the all-dates extract grouped and read the folder back with the fixed schema."""
    out = new_output_dir(spark, "extract_readback")
    sinks.write_groups(all_dates_extract(spark, folder), out)
    return sinks.read_groups(spark, out)


def write_csv(spark, folder, date: str = DEFAULT_DATE):
    """One date's extract written as a single headed gzip CSV output and read back."""
    out = new_output_dir(spark, "write_csv") + ".csv.gz"
    rows = daily_extract_rows(spark, folder, date)
    sinks.write_csv(rows, out)
    back = sinks.read_csv(spark, out, rows.schema)
    return back.select("event_type", "route", "oday", "tst", "drst", "tsi")


def append_csv(spark, folder, first: str = "2024-03-05", second: str = "2024-03-06"):
    """Create an output with one date's extract, append the next date's, read back."""
    out = new_output_dir(spark, "append_csv") + ".csv.gz"
    a = daily_extract_rows(spark, folder, first)
    sinks.append_csv(a, out)
    sinks.append_csv(daily_extract_rows(spark, folder, second), out)
    return sinks.read_csv(spark, out, a.schema).select("event_type", "route", "dir", "oday", "tst")



# Text extract, conversion, requests and ingest -------------------------------

def daily_extract_from_text(spark, folder, date: str = DEFAULT_TEXT_DATE, storage_root: str | None = None,
                            routes: Sequence[str] = DEFAULT_ROUTES,
                            event_types: Sequence[str] = DEFAULT_EVENT_TYPES):
    """The batch extract run from raw dump text: parsed, filtered, written grouped, read back.

    Malformed fields and lines of the date's dumps are written beside the
    groups in ``_problems``. Each line is parsed once; only lines that are
    kept or have a problem are stored in between.
    """
    lines = X.available_dumps(read_table(spark, folder, "dump_lines"), read_table(spark, folder, "source_blobs"),
                              date, storage_root)
    kept = F.col("complete") & filters.extract_filter(routes, event_types)
    parsed = checkpointed(dump_text.rows_with_problems(lines, EXTRACT_COLUMNS)
                          .where(kept | (F.size("problems") > 0)))
    out = new_output_dir(spark, "daily_extract_from_text")
    dump_text.listed_problems(parsed).write.parquet(f"{out}/_problems")
    sinks.write_groups(X.extract_rows(parsed.where("complete"), routes, event_types), out)
    return sinks.read_groups(spark, out)


def convert_dumps(spark, folder):
    """All dump text parsed, datetimes converted and formatted, written as headed gzip CSV, read back."""
    parsed = dump_text.parse_lines(read_table(spark, folder, "dump_lines"), keep=("source_file",))
    text = DT.format_datetime_columns(DT.cast_datetime_columns(parsed))
    out = new_output_dir(spark, "convert_dumps") + ".csv.gz"
    sinks.write_csv(text, out)
    return sinks.read_csv(spark, out, text.schema)


def request_batch_extract(spark, folder, output_dir: str | None = None):
    """Run the extract for every valid request; per-request counts, extracts written grouped.

    The table ``_targets`` below ``output_dir`` gives the folder of each request's target.
    """
    return R.run_requests(read_table(spark, folder, "extract_requests"), _events(spark, folder),
                          read_table(spark, folder, "source_blobs"),
                          output_dir or new_output_dir(spark, "request_batch_extract"))


def _ingest(spark, folder, pairs, first, last, storage_root, copy_dir):
    blobs = read_table(spark, folder, "source_blobs")
    in_range = D.of_dates(F.col("source_file"), first, last)
    return I.ingest(M.feed_manifest(M.regions(blobs, storage_root), pairs, first, last, archive_dir(spark, folder)),
                    blobs, read_table(spark, folder, "archive_files"),
                    read_table(spark, folder, "dump_lines").where(in_range),
                    _events(spark, folder).where(in_range), copy_dir)


def incremental_ingest(spark, folder, date: str = DEFAULT_TEXT_DATE,
                       feed: tuple[str, str] = ("csv/VehiclePosition", "vp"),
                       storage_root: str | None = None, copy_dir: str | None = None):
    """Copy one date's pending dumps of one feed into the archive; report what was copied.

    A rerun with the same ``copy_dir`` copies nothing.
    """
    return _ingest(spark, folder, [feed], date, date, storage_root,
                   copy_dir or new_output_dir(spark, "incremental_ingest"))


def archive_date_range(spark, folder, first: str = DEFAULT_DATE_RANGE[0], last: str = DEFAULT_DATE_RANGE[1],
                       storage_root: str | None = None, copy_dir: str | None = None):
    """Backfill the archive over a date range and every feed of the feeds table.

    A rerun with the same ``copy_dir`` copies nothing.
    """
    return _ingest(spark, folder, feeds(spark, folder), first, last, storage_root,
                   copy_dir or new_output_dir(spark, "archive_date_range"))


def history_load(spark, folder, history_dir: str | None = None):
    """Load all dump text into the typed event history, each event once; counts per dump.

    Without ``history_dir``, a history is begun with the event table. A rerun
    with the same one adds nothing.
    """
    if history_dir is None:
        history_dir = new_output_dir(spark, "history_load")
        H.start_history(_events(spark, folder), history_dir)
    return H.load_dumps(read_table(spark, folder, "dump_lines"), history_dir)


def archive_repair(spark, folder, storage_root: str | None = None, copy_dir: str | None = None):
    """Fresh copies of archived dumps that are empty or older than their source.

    A rerun with the same ``copy_dir`` repairs nothing.
    """
    return I.repair(read_table(spark, folder, "source_blobs"), read_table(spark, folder, "archive_files"),
                    read_table(spark, folder, "dump_lines"), _events(spark, folder), archive_dir(spark, folder),
                    copy_dir or new_output_dir(spark, "archive_repair"), storage_root)


# Streaming -----------------------------------------------------------------------

def _stream_dirs(spark, name):
    base = new_output_dir(spark, name)
    return base + "/out", base + "/checkpoint"


def streaming_extract(spark, folder):
    """The extract as a stream over the event table; the file sink's rows, read back."""
    return S.streaming_extract(spark, folder, *_stream_dirs(spark, "streaming_extract"))


def streaming_route_counts(spark, folder):
    """Stateful running counts per (oday, route, event_type), upserted per batch."""
    return S.streaming_route_counts(spark, folder, *_stream_dirs(spark, "streaming_route_counts"))


def streaming_latest_position(spark, folder):
    """Each batch reduces its reports to one per vehicle and upserts them."""
    return S.streaming_latest_position(spark, folder, *_stream_dirs(spark, "streaming_latest_position"))


def streaming_parse_problems(spark, folder):
    """Parse arriving dump text; typed rows and problems go to separate sinks."""
    return S.streaming_parse_problems(spark, folder, *_stream_dirs(spark, "streaming_parse_problems"))


def streaming_archive_ingest(spark, folder):
    """Watch the object listing and copy each new well-formed hourly dump once."""
    return S.streaming_archive_ingest(spark, folder, archive_dir(spark, folder),
                                      *_stream_dirs(spark, "streaming_archive_ingest"))


# Expected results of the jobs above as DuckDB SQL (views named as the tables)

_DAY_ROWS = Q.available_rows(DEFAULT_DATE)

FILTER_ROUTES_SQL = f"SELECT * FROM hfp_events WHERE route IN {Q.ROUTES}"
FILTER_EVENT_TYPES_SQL = f"SELECT * FROM hfp_events WHERE event_type IN {Q.TYPES}"
DROP_MISSING_KEYS_SQL = f"SELECT * FROM hfp_events WHERE {Q.valid('oday')} AND dir IS NOT NULL"
PROJECT_COLUMNS_SQL = f"SELECT {', '.join(EXTRACT_COLUMNS)} FROM hfp_events"
MILLIS_TO_TIMESTAMP_SQL = (f"SELECT source_file, uuid, tst, {Q.ms_ts('tst')} AS tst_ts, "
                           f"{Q.ms_ts('received_at')} AS received_ts FROM hfp_events")
MILLIS_TO_DATE_SQL = f"SELECT source_file, uuid, oday, {Q.ms_date('oday')} AS oday_date FROM hfp_events"
CAST_DATETIME_COLUMNS_SQL = (f"SELECT * REPLACE ({Q.ms_ts('received_at')} AS received_at, "
                             f"{Q.ms_ts('tst')} AS tst, {Q.ms_date('oday')} AS oday) FROM hfp_events")
FORMAT_DATETIME_COLUMNS_SQL = (f"SELECT * REPLACE ({Q.ts_text('received_at')} AS received_at, "
                               f"{Q.ts_text('tst')} AS tst, {Q.date_text('oday')} AS oday) FROM hfp_events")
UNION_DUMPS_SQL = f"SELECT * FROM {_DAY_ROWS}"
DAILY_EXTRACT_SQL = f"SELECT {Q.EXTRACT_SELECT} FROM {_DAY_ROWS} WHERE {Q.EXTRACT_FILTER}"
ALL_DATES_EXTRACT_SQL = f"SELECT {Q.EXTRACT_SELECT} FROM hfp_events WHERE {Q.EXTRACT_FILTER}"
EXTRACT_READBACK_SQL = ALL_DATES_EXTRACT_SQL
GROUP_KEYS_SQL = (f"SELECT route, dir, oday, count(*) AS n_rows FROM ({ALL_DATES_EXTRACT_SQL}) "
                  "GROUP BY route, dir, oday ORDER BY route, dir, oday")
WRITE_GROUPS_SQL = (f"SELECT oday, route, dir, count(*) AS n_rows FROM ({ALL_DATES_EXTRACT_SQL}) "
                    "GROUP BY oday, route, dir")
GROUP_OUTPUT_NAMES_SQL = (f"SELECT DISTINCT oday, route, dir, 'hfp_' || oday || '_' || route || '_' "
                          f"|| CAST(dir AS VARCHAR) || '.csv.gz' AS outfile FROM ({ALL_DATES_EXTRACT_SQL})")
WRITE_CSV_SQL = f"SELECT event_type, route, oday, tst, drst, tsi FROM ({DAILY_EXTRACT_SQL})"
APPEND_CSV_SQL = (
    f"SELECT event_type, route, dir, oday, tst FROM ("
    f"SELECT {Q.EXTRACT_SELECT} FROM {Q.available_rows('2024-03-05')} WHERE {Q.EXTRACT_FILTER} "
    f"UNION ALL SELECT {Q.EXTRACT_SELECT} FROM {Q.available_rows('2024-03-06')} WHERE {Q.EXTRACT_FILTER})")
RUN_COUNTS_SQL = f"""
SELECT u.url AS full_url, u.url IN (SELECT blob_url FROM source_blobs) AS available,
       count(e.source_file) AS rows_read,
       count(e.source_file) FILTER (WHERE {Q.EXTRACT_FILTER.replace('route', 'e.route').replace('event_type', 'e.event_type').replace('oday', 'e.oday').replace('dir ', 'e.dir ')}) AS rows_kept,
       count(DISTINCT CASE WHEN {Q.EXTRACT_FILTER.replace('route', 'e.route').replace('event_type', 'e.event_type').replace('oday', 'e.oday').replace('dir ', 'e.dir ')}
                           THEN (e.oday, e.route, e.dir) END) AS groups
FROM {Q.dump_urls(DEFAULT_DATE)} u
LEFT JOIN hfp_events e ON e.source_file = u.url AND u.url IN (SELECT blob_url FROM source_blobs)
GROUP BY u.url
"""

_HELD = f"(SELECT file_path FROM archive_files)"


def _pending_sql(dates: list[str], feeds_sql: str) -> str:
    days = ", ".join(f"('{d}')" for d in dates)
    return f"""
WITH m AS (
  SELECT f.result_prefix || '_' || d.d || '-' || lpad(CAST(h.range AS VARCHAR), 2, '0') || '.csv' AS csv_name,
         regexp_replace(r.storage_url, '/$', '') || '/'
           || regexp_replace(regexp_replace(f.blob_prefix, '^/', ''), '/$', '') || '/' || d.d || '-'
           || lpad(CAST(h.range AS VARCHAR), 2, '0') || '.csv' AS full_url
  FROM (SELECT DISTINCT storage_url FROM source_blobs) r, {feeds_sql} f, (VALUES {days}) d(d), range(24) h)
SELECT m.csv_name, m.full_url, b.size_bytes
FROM m JOIN source_blobs b ON b.blob_url = m.full_url
WHERE {M.ARCHIVE_DIR_SQL} || '/' || m.csv_name NOT IN {_HELD}
  AND {M.ARCHIVE_DIR_SQL} || '/' || m.csv_name || '.gz' NOT IN {_HELD}
"""


INCREMENTAL_INGEST_SQL = _pending_sql(
    [DEFAULT_TEXT_DATE], "(SELECT 'csv/VehiclePosition' AS blob_prefix, 'vp' AS result_prefix)")
ARCHIVE_DATE_RANGE_SQL = _pending_sql(D.date_range(*DEFAULT_DATE_RANGE), "feeds")

STREAMING_EXTRACT_SQL = ALL_DATES_EXTRACT_SQL
STREAMING_ROUTE_COUNTS_SQL = f"""
SELECT {Q.ms_date('oday')} AS oday, route, event_type, count(*) AS n FROM hfp_events
WHERE route IS NOT NULL AND event_type IS NOT NULL AND {Q.valid('oday')} GROUP BY ALL
"""
STREAMING_ARCHIVE_INGEST_SQL = f"""
SELECT csv_name, blob_url FROM (
  SELECT CASE regexp_extract(blob_name, '^csv/(VehiclePosition|OtherEvent)/', 1)
              WHEN 'VehiclePosition' THEN 'vp' ELSE 'ev' END || '_'
           || regexp_extract(blob_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) || '.csv' AS csv_name,
         blob_url, last_modified
  FROM source_blobs
  WHERE regexp_matches(blob_name, '^csv/(VehiclePosition|OtherEvent)/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv$'))
WHERE {M.ARCHIVE_DIR_SQL} || '/' || csv_name NOT IN {_HELD}
  AND {M.ARCHIVE_DIR_SQL} || '/' || csv_name || '.gz' NOT IN {_HELD}
"""
