"""The extract driven by a table of requests, every valid request in one plan.

Each valid request expands (by generators) into its hourly dump URLs; the
events of listed dumps are joined to the requests that ask for them on
``source_file``; each request's own route and event-type lists filter its
rows. The join's small side is bounded by requests x feeds x 24; adaptive
execution broadcasts it when its measured size allows and splits a hot dump
otherwise.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.datetimes import cast_datetime_columns, format_datetime_columns
from fleetlake.operators.filters import has_keys
from fleetlake.plans import manifest as M
from fleetlake.plans.ingest import rows_of_dumps
from fleetlake.schema import EXTRACT_COLUMNS
from fleetlake.sinks.csv import write_groups
from fleetlake.storage import checkpointed


def request_dumps(requests: DataFrame, source_blobs: DataFrame) -> DataFrame:
    """(request_id, source_file) of every listed dump that a valid request asks for, once each."""
    listed = source_blobs.select(F.col("blob_url").alias("full_url"))
    return (M.multi_feed_manifest(requests).join(listed, "full_url", "left_semi")
            .select("request_id", F.col("full_url").alias("source_file")).distinct())


def target_folders(requests: DataFrame) -> DataFrame:
    """Each request's target and the name of its folder below the output: readable, and unique by a hash."""
    target = F.regexp_replace("target_dir", "/$", "")
    name = F.regexp_replace(F.regexp_replace(target, "^/", ""), "[^A-Za-z0-9.-]+", "_")
    return requests.select("request_id", "target_dir",
                           F.concat(name, F.lit("-"), F.substring(F.sha2(target, 256), 1, 12)).alias("folder"))


def run_requests(requests: DataFrame, events: DataFrame, source_blobs: DataFrame,
                 output_dir: str) -> DataFrame:
    """Write every valid request's extract and return per-request counts.

    Rows are counted once per dump, in a scan of the dump names alone; only
    rows that a request keeps are joined to it and checkpointed. All extracts
    are one write, grouped by (target folder, oday, route, dir) below
    ``output_dir``; requests sharing a target append to the same groups. The
    table ``_targets`` there gives each request's folder.
    """
    asked = checkpointed(request_dumps(requests, source_blobs))
    targets = target_folders(requests)
    targets.select("request_id", "target_dir", F.concat(F.lit("p_target_dir="), "folder").alias("folder")) \
        .write.mode("append").parquet(f"{output_dir.rstrip('/')}/_targets")
    wanted = (asked.join(requests.select("request_id", "routes", "event_types"), "request_id")
              .join(targets.select("request_id", F.col("folder").alias("target_dir")), "request_id"))
    kept = checkpointed(
        events.where(has_keys()).select("source_file", *EXTRACT_COLUMNS).join(wanted, "source_file")
        .where(F.array_contains("routes", F.col("route")) & F.array_contains("event_types", F.col("event_type")))
        .select("request_id", "target_dir", *EXTRACT_COLUMNS))
    converted = format_datetime_columns(cast_datetime_columns(kept.select(*EXTRACT_COLUMNS, "target_dir")))
    write_groups(converted, output_dir, keys=["target_dir", "oday", "route", "dir"])

    per_dump = rows_of_dumps(events, asked.withColumnRenamed("source_file", "full_url")).groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    read = (asked.join(per_dump, "source_file", "left").groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("files_available"), F.sum("_rows").alias("rows_read")))
    written = (kept.groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("rows_kept"),
                    F.count_distinct(F.struct("oday", "route", "dir")).alias("groups")))
    n_feeds = F.size(F.split(F.col("blob_prefixes"), ","))
    tried = requests.select("request_id", n_feeds.alias("_n_feeds"))
    return (M.request_validation(requests).join(tried, "request_id")
            .join(read, "request_id", "left").join(written, "request_id", "left")
            .select("request_id", "valid",
                    F.when(F.col("valid"), 24 * F.col("_n_feeds")).otherwise(0).cast("bigint")
                    .alias("files_tried"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("files_available", "rows_read", "rows_kept", "groups")]))


# Expected results as DuckDB SQL (views named as the tables) ---------------

REQUEST_BATCH_EXTRACT_SQL = """
WITH r AS (
  SELECT *, regexp_matches(requested_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            AND try_strptime(requested_date, '%Y-%m-%d') IS NOT NULL
            AND len(string_split(blob_prefixes, ',')) = len(string_split(result_prefixes, ',')) AS valid
  FROM extract_requests),
u AS (
  SELECT DISTINCT r.request_id, r.routes, r.event_types,
         regexp_replace(r.storage_url, '/$', '') || '/'
           || regexp_replace(regexp_replace(string_split(r.blob_prefixes, ',')[i.range], '^/', ''), '/$', '')
           || '/' || r.requested_date || '-' || lpad(CAST(h.range AS VARCHAR), 2, '0') || '.csv' AS url
  FROM r, range(1, 25) i, range(24) h
  WHERE r.valid AND i.range <= len(string_split(r.blob_prefixes, ','))),
a AS (SELECT * FROM u WHERE url IN (SELECT blob_url FROM source_blobs)),
e AS (
  SELECT a.request_id, e.route, e.dir, e.oday,
         list_contains(a.routes, e.route) AND list_contains(a.event_types, e.event_type)
           AND e.oday IS NOT NULL AND NOT isnan(e.oday) AND e.dir IS NOT NULL AS k
  FROM a JOIN hfp_events e ON e.source_file = a.url),
c AS (
  SELECT request_id, count(*) AS rows_read, count(*) FILTER (WHERE k) AS rows_kept,
         count(DISTINCT CASE WHEN k THEN (oday, route, dir) END) AS groups
  FROM e GROUP BY request_id)
SELECT r.request_id, r.valid,
       CASE WHEN r.valid THEN 24 * len(string_split(r.blob_prefixes, ',')) ELSE 0 END AS files_tried,
       (SELECT count(*) FROM a WHERE a.request_id = r.request_id) AS files_available,
       coalesce(c.rows_read, 0) AS rows_read, coalesce(c.rows_kept, 0) AS rows_kept,
       coalesce(c.groups, 0) AS groups
FROM r LEFT JOIN c USING (request_id)
"""
