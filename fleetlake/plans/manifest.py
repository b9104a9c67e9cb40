"""Which hourly dumps exist, which are archived, and which are still to fetch.

Manifests are generated with array generators (``sequence`` + ``explode``),
never with cross joins, and are checked against the source and archive
listings with equi-joins. Listings grow with the number of stored objects,
not with rows, so every join here is between small tables.
"""
from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import dumps as D

#: Feeds and the result prefixes that name their archived copies.
FEED_PAIRS = (("VehiclePosition", "vp"), ("OtherEvent", "ev"))


def _hours() -> Column:
    return F.sequence(F.lit(0), F.lit(23))


def _date_hour(date: Column, hour: Column) -> Column:
    return F.format_string("%s-%02d", date, hour)


def _prefix_lists() -> tuple[Column, Column]:
    return F.split(F.col("blob_prefixes"), ","), F.split(F.col("result_prefixes"), ",")


def request_validation(requests: DataFrame) -> DataFrame:
    """Each request with the first failing check as ``reason`` (null when valid)."""
    d = F.col("requested_date")
    blobs, results = _prefix_lists()
    reason = (F.when(~d.rlike(D.DATE_PATTERN), F.lit("bad_date_format"))
              .when(F.try_to_date(d, "yyyy-MM-dd").isNull(), F.lit("bad_date"))
              .when(F.size(blobs) != F.size(results), F.lit("prefix_count_mismatch")))
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def _with_manifest_columns(df: DataFrame, dir_col: Column) -> DataFrame:
    """Add the per-hour names to rows holding date, hour, prefixes and storage_url."""
    dh = _date_hour(F.col("requested_date"), F.col("hour"))
    csv_name = F.concat(F.col("result_prefix"), F.lit("_"), dh, F.lit(".csv"))
    return df.select(
        "*",
        dh.alias("date_hour_str"),
        csv_name.alias("csv_name"),
        F.concat(D.strip_trailing_slash_col(dir_col), F.lit("/"), csv_name).alias("local_path"),
        D.dump_url_col(F.col("storage_url"), F.col("blob_prefix"), dh).alias("full_url"),
    )


def hourly_manifest(requests: DataFrame) -> DataFrame:
    """24 hourly rows per request with a valid date, for its first feed pair."""
    blobs, results = _prefix_lists()
    rows = (requests.where(D.is_valid_date_text(F.col("requested_date")))
            .select("request_id", "requested_date", "storage_url", "target_dir",
                    blobs[0].alias("blob_prefix"), results[0].alias("result_prefix"),
                    F.explode(_hours()).alias("hour")))
    return (_with_manifest_columns(rows, F.col("target_dir"))
            .select("request_id", "date_hour_str", "csv_name", "local_path", "full_url"))


def _feed_pairs(requests: DataFrame) -> DataFrame:
    """Requests with a valid date and equal-length prefix lists, one row per feed pair."""
    blobs, results = _prefix_lists()
    ok = D.is_valid_date_text(F.col("requested_date")) & (F.size(blobs) == F.size(results))
    pairs = F.arrays_zip(blobs.alias("blob_prefix"), results.alias("result_prefix"))
    return (requests.where(ok)
            .select("request_id", "requested_date", "storage_url", "target_dir",
                    F.explode(pairs).alias("pair"))
            .select("request_id", "requested_date", "storage_url", "target_dir",
                    "pair.blob_prefix", "pair.result_prefix"))


def multi_feed_manifest(requests: DataFrame, archive_dir: str | None = None) -> DataFrame:
    """Hourly manifests of every feed pair of every valid request, stacked.

    ``local_path`` is below the request's target directory, or below
    ``archive_dir`` when one is given.
    """
    rows = _feed_pairs(requests).withColumn("hour", F.explode(_hours()))
    dir_col = F.col("target_dir") if archive_dir is None else F.lit(archive_dir)
    return (_with_manifest_columns(rows, dir_col)
            .select("request_id", "blob_prefix", "result_prefix", "date_hour_str",
                    "csv_name", "local_path", "full_url"))


def held_names(archive_files: DataFrame) -> DataFrame:
    """Archive paths with one ``.gz`` suffix removed: the plain names held, any size."""
    path = F.col("file_path")
    plain = F.when(path.endswith(".gz"), F.expr("substring(file_path, 1, length(file_path) - 3)")) \
        .otherwise(path)
    return archive_files.select(plain.alias("_held")).distinct()


def flag_availability(manifest: DataFrame, source_blobs: DataFrame,
                      archive_files: DataFrame) -> DataFrame:
    """Add ``remote_file_exists`` (exact URL listed) and ``local_file_exists`` (held, .gz or not)."""
    remote = source_blobs.select(F.col("blob_url").alias("_remote")).distinct()
    held = held_names(archive_files)
    return (manifest
            .join(remote, manifest["full_url"] == remote["_remote"], "left")
            .join(held, manifest["local_path"] == held["_held"], "left")
            .withColumn("remote_file_exists", F.col("_remote").isNotNull())
            .withColumn("local_file_exists", F.col("_held").isNotNull())
            .drop("_remote", "_held"))


def manifest_availability(requests: DataFrame, source_blobs: DataFrame,
                          archive_files: DataFrame, archive_dir: str) -> DataFrame:
    """Manifest rows flagged for presence at the source and in the archive."""
    archive_dir = D.strip_trailing_slash(archive_dir)
    m = multi_feed_manifest(requests, archive_dir)
    return (flag_availability(m, source_blobs, archive_files)
            .select("request_id", "blob_prefix", "date_hour_str", "full_url", "local_path",
                    "remote_file_exists", "local_file_exists"))


def ingest_status() -> Column:
    return (F.when(~F.col("remote_file_exists"), F.lit("missing"))
            .when(F.col("local_file_exists"), F.lit("present"))
            .otherwise(F.lit("pending")))


def ingest_plan(requests: DataFrame, source_blobs: DataFrame, archive_files: DataFrame,
                archive_dir: str) -> DataFrame:
    """Each manifest row as missing at the source, already held, or pending download."""
    archive_dir = D.strip_trailing_slash(archive_dir)
    m = multi_feed_manifest(requests, archive_dir)
    return (flag_availability(m, source_blobs, archive_files)
            .select("request_id", "blob_prefix", "date_hour_str", "csv_name",
                    ingest_status().alias("status")))


def regions(source_blobs: DataFrame, storage_root: str | None = None) -> DataFrame:
    """Storage roots as rows of ``storage_url``: the given one, or all that the listing names."""
    if storage_root is None:
        return source_blobs.select("storage_url").distinct()
    return source_blobs.sparkSession.createDataFrame([(storage_root,)], "storage_url string")


def feed_manifest(storage: DataFrame, feeds: Sequence[tuple[str, str]], first: str, last: str,
                  archive_dir: str) -> DataFrame:
    """Hourly manifest of a range of dates for every region and feed.

    ``storage`` has one row per region (see ``regions``); ``feeds`` are pairs
    of blob prefix and result prefix. Columns: storage_url, blob_prefix,
    result_prefix, date_hour_str, csv_name, local_path, full_url.
    """
    pairs = F.array(*[F.struct(F.lit(b).alias("blob_prefix"), F.lit(r).alias("result_prefix")) for b, r in feeds])
    days = F.sequence(F.to_date(F.lit(D.validate_date(first))), F.to_date(F.lit(D.validate_date(last))))
    rows = (storage.select("storage_url", F.explode(pairs.cast(
                "array<struct<blob_prefix:string,result_prefix:string>>")).alias("feed"))
            .select("storage_url", "feed.*", F.explode(days.cast("array<string>")).alias("requested_date"))
            .withColumn("hour", F.explode(_hours())))
    return (_with_manifest_columns(rows, F.lit(D.strip_trailing_slash(archive_dir)))
            .select("storage_url", "blob_prefix", "result_prefix", "date_hour_str", "csv_name",
                    "local_path", "full_url"))


def pending_dumps(manifest: DataFrame, source_blobs: DataFrame,
                  archive_files: DataFrame) -> DataFrame:
    """Manifest rows listed at the source and not held: what a copy job must fetch.

    Adds ``size_bytes`` and ``last_modified`` of the source object.
    """
    listed = source_blobs.select(F.col("blob_url").alias("full_url"), "size_bytes", "last_modified")
    held = held_names(archive_files)
    return (manifest.join(listed, "full_url", "inner")
            .join(held, manifest["local_path"] == held["_held"], "left_anti"))


def missing_hours(manifest: DataFrame, source_blobs: DataFrame) -> DataFrame:
    """Manifest rows whose dump is not listed at the source."""
    listed = source_blobs.select(F.col("blob_url").alias("full_url"))
    return manifest.join(listed, "full_url", "left_anti")


def missing_dump_report(source_blobs: DataFrame, blob_prefixes: Sequence[str], first: str,
                        last: str) -> DataFrame:
    """Hourly dumps missing at the source, per storage region, feed and date."""
    expected = feed_manifest(regions(source_blobs), [(p, "") for p in blob_prefixes], first, last, "")
    return missing_hours(expected, source_blobs).select("storage_url", "blob_prefix", "date_hour_str")


def stray_blobs(source_blobs: DataFrame) -> DataFrame:
    """Objects in the dump store that are not well-formed hourly dumps."""
    name = F.col("blob_name")
    date = F.regexp_extract(name, D.DUMP_NAME_PATTERN, 2)
    hour = F.regexp_extract(name, D.DUMP_NAME_PATTERN, 3)
    good = (name.rlike(D.DUMP_NAME_PATTERN)
            & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
            & (hour.try_cast("int") <= 23))
    return source_blobs.where(~good).select("blob_url", "blob_name", "size_bytes")


def _archive_name_pattern(archive_dir: str) -> str:
    return "^" + re.escape(D.strip_trailing_slash(archive_dir)) + \
        r"/([a-z]+_[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv)(\.gz)?$"


def archive_integrity(archive_files: DataFrame, archive_dir: str) -> DataFrame:
    """Each archive file as good, empty, duplicate (held both plain and gzip) or stray."""
    pat = _archive_name_pattern(archive_dir)
    path = F.col("file_path")
    csv_name = F.when(path.rlike(pat), F.regexp_extract(path, pat, 1))
    files = archive_files.select("file_path", "size_bytes", csv_name.alias("csv_name"))
    forms = (files.where(F.col("csv_name").isNotNull()).groupBy("csv_name")
             .agg(F.count(F.lit(1)).alias("_forms")))
    files = files.join(forms, "csv_name", "left")
    n_forms = F.col("_forms")
    kind = (F.when(F.col("csv_name").isNull(), F.lit("stray"))
            .when(F.col("size_bytes") == 0, F.lit("empty"))
            .when(n_forms > 1, F.lit("duplicate"))
            .otherwise(F.lit("good")))
    return files.select("file_path", kind.alias("kind"), "csv_name")


def dumps_with_names(source_blobs: DataFrame, feed_pairs: Sequence[tuple[str, str]],
                     storage_root: str | None = None) -> DataFrame:
    """Listed dumps ``<root>/csv/<feed>/<date>-<hour>.csv`` of the given feeds, with their ``csv_name``.

    ``feed_pairs`` pair a feed with its result prefix. Without a storage root,
    each object is looked for below its own region's.
    """
    root = D.strip_trailing_slash_col(F.col("storage_url"))
    below = F.substring(F.col("blob_url"), F.length(root) + 1, F.length("blob_url"))
    name = r"^/csv/([A-Za-z]+)/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv$"
    prefix = F.create_map(*[F.lit(x) for pair in feed_pairs for x in pair])[F.regexp_extract(below, name, 1)]
    dumps = source_blobs.where(F.col("blob_url").startswith(root) & below.rlike(name))
    if storage_root is not None:
        dumps = dumps.where(root == D.strip_trailing_slash(storage_root))
    return (dumps.withColumn("csv_name", F.concat(prefix, F.lit("_"), F.regexp_extract(below, name, 2), F.lit(".csv")))
            .where(F.col("csv_name").isNotNull()))


def archived_dumps(archive_files: DataFrame, archive_dir: str) -> DataFrame:
    """Archive files that are copies of dumps, plain or gzip, with their ``csv_name``."""
    pattern = _archive_name_pattern(archive_dir)
    return (archive_files.where(F.col("file_path").rlike(pattern))
            .withColumn("csv_name", F.regexp_extract("file_path", pattern, 1)))


def stale_archive_files(source_blobs: DataFrame, archive_files: DataFrame, archive_dir: str,
                        storage_root: str | None = None,
                        feed_pairs: Sequence[tuple[str, str]] = FEED_PAIRS) -> DataFrame:
    """Archived dumps whose source object changed after the archive copy was made."""
    copies = archived_dumps(archive_files, archive_dir).select("csv_name", "file_path", "modified_at")
    return (dumps_with_names(source_blobs, feed_pairs, storage_root).join(copies, "csv_name")
            .where(F.col("last_modified") > F.col("modified_at"))
            .select("blob_url", "file_path", "last_modified", "modified_at"))


def dump_publication_delay(source_blobs: DataFrame) -> DataFrame:
    """Seconds between the end of each well-formed dump's hour and its last modification.

    Tells when an hour's dumps are complete at the source, so ingestion can be
    scheduled after them, and shows dumps rewritten long after their hour.
    Columns: blob_url, feed, date_hour_str, delay_s. Epoch arithmetic, so the
    session time zone has no effect.
    """
    name = F.col("blob_name")
    date = F.regexp_extract(name, D.DUMP_NAME_PATTERN, 2)
    hour = F.regexp_extract(name, D.DUMP_NAME_PATTERN, 3).try_cast("int")
    day = F.try_to_date(date, "yyyy-MM-dd")
    good = name.rlike(D.DUMP_NAME_PATTERN) & day.isNotNull() & (hour <= 23)
    hour_end_s = F.unix_date(day).cast("bigint") * 86_400 + (hour + 1).cast("bigint") * 3_600
    return (source_blobs.where(good)
            .select("blob_url",
                    F.regexp_extract(name, D.DUMP_NAME_PATTERN, 1).alias("feed"),
                    F.concat(date, F.lit("-"), F.regexp_extract(name, D.DUMP_NAME_PATTERN, 3))
                    .alias("date_hour_str"),
                    (F.unix_micros("last_modified") / 1e6 - hour_end_s).alias("delay_s")))

# Expected results as DuckDB SQL (views named as the tables) ---------------

_VALID_DATE = ("regexp_matches(requested_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "AND try_strptime(requested_date, '%Y-%m-%d') IS NOT NULL")
_DH = "requested_date || '-' || lpad(CAST(h.range AS VARCHAR), 2, '0')"
_URL = ("regexp_replace(storage_url, '/$', '') || '/' || "
        "regexp_replace(regexp_replace(bp, '^/', ''), '/$', '') || '/' || " + _DH + " || '.csv'")
ARCHIVE_DIR_SQL = (
    "(SELECT d FROM (SELECT regexp_extract(file_path, "
    "'^(.*)/[a-z]+_[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.csv(\\.gz)?$', 1) AS d, count(*) AS c "
    "FROM archive_files GROUP BY 1) WHERE d <> '' ORDER BY c DESC, d LIMIT 1)")

REQUEST_VALIDATION_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id,
    CASE WHEN NOT regexp_matches(requested_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'bad_date_format'
         WHEN try_strptime(requested_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN len(string_split(blob_prefixes, ',')) <> len(string_split(result_prefixes, ','))
           THEN 'prefix_count_mismatch' END AS reason
  FROM extract_requests)
"""

HOURLY_MANIFEST_SQL = f"""
WITH r AS (
  SELECT request_id, requested_date, storage_url, target_dir,
         string_split(blob_prefixes, ',')[1] AS bp, string_split(result_prefixes, ',')[1] AS rp
  FROM extract_requests WHERE {_VALID_DATE})
SELECT request_id, {_DH} AS date_hour_str, rp || '_' || {_DH} || '.csv' AS csv_name,
       regexp_replace(target_dir, '/$', '') || '/' || rp || '_' || {_DH} || '.csv' AS local_path,
       {_URL} AS full_url
FROM r, range(24) h
"""

_PAIRS = f"""
WITH r AS (
  SELECT request_id, requested_date, storage_url, target_dir,
         string_split(blob_prefixes, ',') AS bl, string_split(result_prefixes, ',') AS rl
  FROM extract_requests WHERE {_VALID_DATE}
    AND len(string_split(blob_prefixes, ',')) = len(string_split(result_prefixes, ','))),
p AS (
  SELECT request_id, requested_date, storage_url, target_dir, bl[i.range] AS bp, rl[i.range] AS rp
  FROM r, range(1, 25) i WHERE i.range <= len(bl)),
m AS (
  SELECT request_id, bp AS blob_prefix, rp AS result_prefix, {_DH} AS date_hour_str,
         rp || '_' || {_DH} || '.csv' AS csv_name, target_dir, {_URL} AS full_url
  FROM p, range(24) h)
"""

MULTI_FEED_MANIFEST_SQL = _PAIRS + """
SELECT request_id, blob_prefix, result_prefix, date_hour_str, csv_name,
       regexp_replace(target_dir, '/$', '') || '/' || csv_name AS local_path, full_url
FROM m
"""

_AVAILABILITY = _PAIRS + f"""
, a AS (
  SELECT m.*, {ARCHIVE_DIR_SQL} || '/' || csv_name AS local_path FROM m),
f AS (
  SELECT a.*, full_url IN (SELECT blob_url FROM source_blobs) AS remote_file_exists,
         (local_path IN (SELECT file_path FROM archive_files)
          OR local_path || '.gz' IN (SELECT file_path FROM archive_files)) AS local_file_exists
  FROM a)
"""

MANIFEST_AVAILABILITY_SQL = _AVAILABILITY + """
SELECT request_id, blob_prefix, date_hour_str, full_url, local_path, remote_file_exists,
       local_file_exists FROM f
"""

INGEST_PLAN_SQL = _AVAILABILITY + """
SELECT request_id, blob_prefix, date_hour_str, csv_name,
       CASE WHEN NOT remote_file_exists THEN 'missing' WHEN local_file_exists THEN 'present'
            ELSE 'pending' END AS status FROM f
"""

MISSING_DUMP_REPORT_SQL = """
WITH e AS (
  SELECT r.storage_url, f.blob_prefix,
         strftime(DATE '2024-03-04' + CAST(d.range AS INTEGER), '%Y-%m-%d') || '-'
           || lpad(CAST(h.range AS VARCHAR), 2, '0') AS date_hour_str
  FROM (SELECT DISTINCT storage_url FROM source_blobs) r, feeds f, range(7) d, range(24) h)
SELECT storage_url, blob_prefix, date_hour_str FROM e
WHERE regexp_replace(storage_url, '/$', '') || '/'
      || regexp_replace(regexp_replace(blob_prefix, '^/', ''), '/$', '') || '/' || date_hour_str || '.csv'
      NOT IN (SELECT blob_url FROM source_blobs)
"""

STRAY_BLOBS_SQL = """
SELECT blob_url, blob_name, size_bytes FROM source_blobs
WHERE NOT (regexp_matches(blob_name, '^csv/[A-Za-z]+/[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.csv$')
           AND try_strptime(regexp_extract(blob_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\\.csv$', 1), '%Y-%m-%d') IS NOT NULL
           AND TRY_CAST(regexp_extract(blob_name, '-([0-9]{2})\\.csv$', 1) AS INTEGER) <= 23)
"""

ARCHIVE_INTEGRITY_SQL = f"""
WITH a AS (
  SELECT file_path, size_bytes,
         CASE WHEN regexp_matches(file_path, '^' || {ARCHIVE_DIR_SQL} || '/[a-z]+_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv(\\.gz)?$')
              THEN regexp_extract(file_path, '([a-z]+_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv)(\\.gz)?$', 1) END AS csv_name
  FROM archive_files)
SELECT file_path,
       CASE WHEN csv_name IS NULL THEN 'stray' WHEN size_bytes = 0 THEN 'empty'
            WHEN count(*) OVER (PARTITION BY csv_name) > 1 THEN 'duplicate' ELSE 'good' END AS kind,
       csv_name
FROM a
"""

STALE_ARCHIVE_FILES_SQL = f"""
WITH s AS (
  SELECT blob_url, last_modified,
         CASE regexp_extract(blob_url, '/csv/([A-Za-z]+)/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv$', 1)
              WHEN 'VehiclePosition' THEN 'vp' WHEN 'OtherEvent' THEN 'ev' END
           || '_' || regexp_extract(blob_url, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) || '.csv' AS csv_name
  FROM source_blobs
  WHERE regexp_matches(blob_url, '^' || regexp_replace(storage_url, '/$', '') || '/csv/[A-Za-z]+/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv$')),
a AS (
  SELECT file_path, modified_at,
         regexp_extract(file_path, '([a-z]+_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv)(\\.gz)?$', 1) AS csv_name
  FROM archive_files
  WHERE regexp_matches(file_path, '^' || {ARCHIVE_DIR_SQL} || '/[a-z]+_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.csv(\\.gz)?$'))
SELECT s.blob_url, a.file_path, s.last_modified, a.modified_at
FROM s JOIN a USING (csv_name) WHERE s.last_modified > a.modified_at
"""

DUMP_PUBLICATION_DELAY_SQL = """
SELECT blob_url, regexp_extract(blob_name, '^csv/([A-Za-z]+)/', 1) AS feed,
       regexp_extract(blob_name, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS date_hour_str,
       epoch(last_modified)
         - (epoch(CAST(regexp_extract(blob_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\\.csv$', 1) AS DATE))
            + 3600 * (CAST(regexp_extract(blob_name, '-([0-9]{2})\\.csv$', 1) AS INTEGER) + 1)) AS delay_s
FROM source_blobs
WHERE regexp_matches(blob_name, '^csv/[A-Za-z]+/[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.csv$')
  AND try_strptime(regexp_extract(blob_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\\.csv$', 1), '%Y-%m-%d') IS NOT NULL
  AND TRY_CAST(regexp_extract(blob_name, '-([0-9]{2})\\.csv$', 1) AS INTEGER) <= 23
"""
