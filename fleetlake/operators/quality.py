"""Data-quality reports over typed vehicle events.

Each report is one aggregation plan: filters are plain column predicates that
reach the parquet scan, grouping uses partial (map-side) aggregation, and
keys with many rows never gather their rows in one place.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.dumps import dump_date_of, dump_hour_start_millis, feed_of
from fleetlake.functions.rows import count_if, oday_date, row_fingerprint
from fleetlake.operators.filters import not_null_or_nan
from fleetlake.schema import RAW_COLUMNS
from fleetlake.sql_fragments import EXTRACT_FILTER, ms_date, valid


def canonical_event_type(c: Column | str = "event_type") -> Column:
    """Upper-cased, trimmed event type (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def null_key_report(events: DataFrame) -> DataFrame:
    """Per dump: rows, and rows lacking operating day or direction, by reason."""
    oday_null = F.col("oday").isNull()
    oday_nan = F.isnan("oday") & F.col("oday").isNotNull()
    dir_null = F.col("dir").isNull()
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(oday_null).alias("oday_null"),
        count_if(oday_nan).alias("oday_nan"),
        count_if(dir_null).alias("dir_null"),
        count_if(oday_null | oday_nan | dir_null).alias("dropped"),
    )


def event_type_anomalies(events: DataFrame) -> DataFrame:
    """Event type values that an exact, case-sensitive filter would miss."""
    et = F.col("event_type")
    odd = et.isNull() | (et != canonical_event_type(et)) | (et == "")
    return (events.where(odd).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("event_type", canonical_event_type("event_type").alias("canonical"), "n_rows"))


def feed_mismatch(events: DataFrame, position_feed: str = "VehiclePosition",
                  other_feed: str = "OtherEvent", position_type: str = "VP") -> DataFrame:
    """Position rows in the other-event feed and other rows in the position feed."""
    feed = feed_of(F.col("source_file"))
    canon = canonical_event_type("event_type")
    wrong = F.col("event_type").isNotNull() & (
        ((feed == position_feed) & (canon != position_type))
        | ((feed == other_feed) & (canon == position_type)))
    return (events.where(wrong).groupBy(feed.alias("feed"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def timestamp_consistency(events: DataFrame) -> DataFrame:
    """Per dump: seconds that disagree with milliseconds, and reception before the event."""
    tst_ok = not_null_or_nan("tst")
    tsi_ok = not_null_or_nan("tsi")
    rec_ok = not_null_or_nan("received_at")
    mismatch = tst_ok & tsi_ok & (F.col("tsi") != F.floor(F.col("tst") / 1000))
    before = tst_ok & rec_ok & (F.col("received_at") < F.col("tst"))
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(mismatch).alias("tsi_mismatch"),
        count_if(before).alias("received_before"),
        count_if(~tst_ok).alias("tst_missing"),
    )


def coordinate_validation(events: DataFrame, lat_min: float = 59.5, lat_max: float = 61.0,
                          long_min: float = 23.5, long_max: float = 26.0) -> DataFrame:
    """Per vehicle and operating day: positions missing, zero, outside a box, or not GPS."""
    lat, lon = F.col("lat"), F.col("long")
    missing = lat.isNull() | lon.isNull()
    zero = (lat == 0.0) & (lon == 0.0)
    inside = lat.between(lat_min, lat_max) & lon.between(long_min, long_max)
    outside = ~missing & ~zero & ~inside
    no_gps = F.col("loc").isNull() | (F.col("loc") != "GPS")
    return (events.where(F.col("unique_vehicle_id").isNotNull() & not_null_or_nan("oday"))
            .groupBy("unique_vehicle_id", oday_date().alias("oday"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 count_if(missing).alias("n_missing"),
                 count_if(zero).alias("n_zero"),
                 count_if(outside).alias("n_outside"),
                 count_if(no_gps).alias("n_no_gps")))


def repeated_rows(events: DataFrame, exact: bool = False) -> DataFrame:
    """Rows that occur more than once identically within one dump.

    Identity covers every column (null equals null, NaN equals NaN). By
    default the grouping shuffles only the dump, the uuid and a 128-bit row
    fingerprint; ``exact=True`` groups on the columns themselves, which is
    exact by construction but shuffles whole rows.
    """
    if exact:
        groups = (events.groupBy(*[F.col(f"`{c}`") for c in events.columns])
                  .agg(F.count(F.lit(1)).alias("copies")))
    else:
        groups = (events.groupBy("source_file", "uuid", row_fingerprint(events).alias("fp"))
                  .agg(F.count(F.lit(1)).alias("copies")))
    return (groups.where(F.col("copies") > 1)
            .groupBy("source_file", "uuid").agg(F.max("copies").alias("copies")))


def redelivered_events(events: DataFrame) -> DataFrame:
    """Events (by uuid) delivered in two or more distinct dumps."""
    return (events.where(F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("source_file").alias("first_file"),
                 F.max("source_file").alias("last_file"))
            .where(F.col("n_files") >= 2))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event: identical repeats and re-deliveries removed.

    Rows with a uuid keep the copy from the smallest dump name (the earliest
    hour of a feed); among copies in that dump the smallest row in column
    order (nulls first) is kept, so the choice is deterministic. Rows without
    a uuid collapse only when wholly identical. Both are one aggregation in a
    single pass: the group is the uuid, plus the whole row where the uuid is
    missing, and the kept row is the minimum of (dump name, columns). The
    minimum combines inside each partition before the shuffle, so a uuid
    with very many copies costs one row per partition.
    """
    cols = events.columns
    rest = [c for c in cols if c != "source_file"]
    whole_row = F.when(F.col("uuid").isNull(), F.struct(*[F.col(f"`{c}`") for c in cols]))
    first = F.min(F.struct(*[F.col(f"`{c}`") for c in ["source_file"] + rest]))
    return (events.groupBy(F.col("uuid").alias("_uuid"), whole_row.alias("_row"))
            .agg(first.alias("_r"))
            .select(*[F.col(f"_r.`{c}`").alias(c) for c in cols]))


def late_rows(events: DataFrame) -> DataFrame:
    """Per dump: events whose time lies before the start of the dump's hour."""
    start = dump_hour_start_millis(F.col("source_file"))
    late = not_null_or_nan("tst") & (F.col("tst") < start)
    return (events.where(late)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_late"),
                 F.max((start - F.col("tst")) / 1000.0).cast("double").alias("max_delay_s")))


def route_catalog(events: DataFrame) -> DataFrame:
    """Every route value seen, with volume, vehicles, operating-day span and text anomalies."""
    od = F.when(not_null_or_nan("oday"), oday_date())
    return (events.where(F.col("route").isNotNull())
            .groupBy("route")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("unique_vehicle_id").alias("n_vehicles"),
                 F.min(od).alias("first_oday"),
                 F.max(od).alias("last_oday"))
            .withColumn("has_space", F.col("route").contains(" "))
            .withColumn("is_numeric", F.col("route").rlike("^[0-9]+$")))


def cross_date_groups(extract_rows: DataFrame) -> DataFrame:
    """Extract groups (oday, route, dir) fed by dumps of more than one date.

    ``extract_rows`` are filtered events that still carry ``source_file`` and
    the numeric ``oday``.
    """
    return (extract_rows
            .groupBy(oday_date().alias("oday"), "route", "dir")
            .agg(F.count_distinct(dump_date_of(F.col("source_file"))).alias("n_dump_dates"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_dump_dates") > 1))


# Expected results as DuckDB SQL (views named as the tables) ---------------


NULL_KEY_REPORT_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE oday IS NULL) AS oday_null,
       count(*) FILTER (WHERE isnan(oday)) AS oday_nan,
       count(*) FILTER (WHERE dir IS NULL) AS dir_null,
       count(*) FILTER (WHERE oday IS NULL OR isnan(oday) OR dir IS NULL) AS dropped
FROM hfp_events GROUP BY source_file
"""

EVENT_TYPE_ANOMALIES_SQL = """
SELECT event_type, upper(trim(event_type)) AS canonical, count(*) AS n_rows
FROM hfp_events
WHERE event_type IS NULL OR event_type <> upper(trim(event_type)) OR event_type = ''
GROUP BY event_type
"""

FEED_MISMATCH_SQL = """
SELECT regexp_extract(source_file, '/csv/([^/]+)/', 1) AS feed, event_type, count(*) AS n_rows
FROM hfp_events
WHERE event_type IS NOT NULL AND (
  (regexp_extract(source_file, '/csv/([^/]+)/', 1) = 'VehiclePosition' AND upper(trim(event_type)) <> 'VP')
  OR (regexp_extract(source_file, '/csv/([^/]+)/', 1) = 'OtherEvent' AND upper(trim(event_type)) = 'VP'))
GROUP BY ALL
"""

TIMESTAMP_CONSISTENCY_SQL = f"""
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE {valid('tst')} AND {valid('tsi')} AND tsi <> floor(tst / 1000)) AS tsi_mismatch,
       count(*) FILTER (WHERE {valid('tst')} AND {valid('received_at')} AND received_at < tst) AS received_before,
       count(*) FILTER (WHERE NOT {valid('tst')}) AS tst_missing
FROM hfp_events GROUP BY source_file
"""

COORDINATE_VALIDATION_SQL = f"""
SELECT unique_vehicle_id, {ms_date('oday')} AS oday, count(*) AS n_rows,
       count(*) FILTER (WHERE lat IS NULL OR long IS NULL) AS n_missing,
       count(*) FILTER (WHERE lat = 0.0 AND long = 0.0) AS n_zero,
       count(*) FILTER (WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = 0.0 AND long = 0.0)
                        AND NOT (lat BETWEEN 59.5 AND 61.0 AND long BETWEEN 23.5 AND 26.0)) AS n_outside,
       count(*) FILTER (WHERE loc IS NULL OR loc <> 'GPS') AS n_no_gps
FROM hfp_events WHERE unique_vehicle_id IS NOT NULL AND {valid('oday')}
GROUP BY ALL
"""

_ALL_COLUMNS = ", ".join(["source_file"] + RAW_COLUMNS)
REPEATED_ROWS_SQL = f"""
SELECT source_file, uuid, max(copies) AS copies FROM (
  SELECT source_file, uuid, count(*) AS copies FROM hfp_events
  GROUP BY {_ALL_COLUMNS} HAVING count(*) > 1
) GROUP BY source_file, uuid
"""

REDELIVERED_EVENTS_SQL = """
SELECT uuid, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM hfp_events WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(DISTINCT source_file) >= 2
"""

LATE_ROWS_SQL = f"""
WITH t AS (
  SELECT source_file, tst,
         (epoch_ms(CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{2}})\\.csv$', 1) AS DATE))
          + 3600000 * CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]{{2}})\\.csv$', 2) AS BIGINT)) AS h0
  FROM hfp_events)
SELECT source_file, count(*) AS n_late, max((h0 - tst) / 1000.0) AS max_delay_s
FROM t WHERE {valid('tst')} AND tst < h0 GROUP BY source_file
"""

ROUTE_CATALOG_SQL = f"""
SELECT route, count(*) AS n_rows, count(DISTINCT unique_vehicle_id) AS n_vehicles,
       min(CASE WHEN {valid('oday')} THEN {ms_date('oday')} END) AS first_oday,
       max(CASE WHEN {valid('oday')} THEN {ms_date('oday')} END) AS last_oday,
       contains(route, ' ') AS has_space, regexp_matches(route, '^[0-9]+$') AS is_numeric
FROM hfp_events WHERE route IS NOT NULL GROUP BY route
"""

CROSS_DATE_GROUPS_SQL = f"""
SELECT {ms_date('oday')} AS oday, route, dir,
       count(DISTINCT regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-[0-9]{{2}}\\.csv$', 1)) AS n_dump_dates,
       count(*) AS n_rows
FROM hfp_events WHERE {EXTRACT_FILTER}
GROUP BY ALL HAVING n_dump_dates > 1
"""

HOURLY_VOLUME_SQL = """
SELECT b.blob_url, coalesce(c.n, 0) AS n_rows, b.size_bytes,
       CASE WHEN coalesce(c.n, 0) > 0 THEN b.size_bytes / c.n END AS bytes_per_row
FROM source_blobs b
LEFT JOIN (SELECT source_file, count(*) AS n FROM hfp_events GROUP BY source_file) c
  ON b.blob_url = c.source_file
WHERE b.blob_name LIKE '%.csv'
"""

DEDUP_EVENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY uuid
    ORDER BY source_file, {", ".join(c + " ASC NULLS FIRST" for c in RAW_COLUMNS)}) AS rn
  FROM hfp_events WHERE uuid IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM hfp_events WHERE uuid IS NULL
"""
