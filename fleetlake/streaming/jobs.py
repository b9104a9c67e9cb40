"""Incremental versions of the batch jobs, as Structured Streaming queries.

Each query reads its table with a file stream source (new files are new
input), keeps its progress in a checkpoint below the shared folder, and runs
with ``availableNow`` so it processes everything present and stops. Outputs
written from ``foreachBatch`` are attempts committed per batch id (see
``fleetlake.storage``): a batch replayed after a failure adds a new attempt
of the same rows and readers take one committed attempt per batch, so stops
and restarts neither lose nor repeat rows, and nothing is overwritten.
"""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.rows import oday_date
from fleetlake.operators import latest as L
from fleetlake.operators.filters import not_null_or_nan
from fleetlake.plans import extract as X
from fleetlake.plans import ingest as I
from fleetlake.plans.manifest import FEED_PAIRS, held_names
from fleetlake.schema import DEFAULT_EVENT_TYPES, DEFAULT_ROUTES
from fleetlake.sinks import csv as sinks
from fleetlake.sources import dump_text
from fleetlake.storage import (checkpointed, commit_attempt, committed_attempts, read_committed,
                               write_attempt)


#: Far beyond any backfill: by default, the file source silently skips files
#: that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table of ``folder`` as a file stream with its fixed schema."""
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("basePath", base)
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob matching the table (a file or a folder of files) lets the file
    # stream source watch it while the folder holds other tables too.
    return reader.parquet(f"{base}/{name}.parque[t]")


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows below ``out`` and commit them."""
    commit_attempt(df.sparkSession, out, write_attempt(df, out, "batch", batch_id))


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The committed rows of every batch written below ``out`` (``batch`` column kept)."""
    return read_committed(spark, out, "batch", schema)


# Keyed tables upserted per batch ---------------------------------------------

def read_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest committed snapshot (older than ``before`` when given), or None.

    The commit list has one row per snapshot, so finding the latest reads
    only markers, never table data.
    """
    marks = committed_attempts(spark, table_dir, "v")
    if before is not None:
        marks = marks.where(F.col("v") < before)
    last = marks.orderBy(F.desc("v")).first()
    if last is None:
        return None
    return spark.read.parquet(f"{table_dir}/v={last['v']}/attempt={last['attempt']}")


def upsert_per_batch(table_dir: str,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame]
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping a keyed table as one snapshot per batch.

    Snapshot ``v=<batch id>`` is ``merge(previous snapshot, batch)``. A batch
    replayed after a failure recomputes its snapshot from the one before it
    as a new committed attempt with the same rows, so replays change
    nothing. Each snapshot is read back from files, so lineage never grows
    across batches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = read_version(spark, table_dir, before=batch_id)
        commit_attempt(spark, table_dir, write_attempt(merge(prev, batch), table_dir, "v", batch_id))
    return apply


def upsert(table_dir: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
           batch: DataFrame) -> DataFrame:
    """Merge one batch of a batch job into a keyed table; returns the table's new snapshot."""
    spark = batch.sparkSession
    last = committed_attempts(spark, table_dir, "v").agg(F.max("v")).first()[0]
    upsert_per_batch(table_dir, merge)(batch, 0 if last is None else last + 1)
    return read_version(spark, table_dir)


# Extract -------------------------------------------------------------------

def start_extract_stream(events: DataFrame, output_dir: str, checkpoint: str,
                         routes: Sequence[str] = DEFAULT_ROUTES,
                         event_types: Sequence[str] = DEFAULT_EVENT_TYPES):
    """Start the streaming extract into a partitioned gzip CSV file sink."""
    rows = X.extract_rows(events, routes, event_types)
    text, opts, parts = sinks.grouped_text(rows)
    return (text.writeStream.format("csv").options(**opts).partitionBy(*parts)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(output_dir))


def streaming_extract(spark: SparkSession, folder: str, output_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the streaming extract to completion; return the sink's rows.

    With one file per dump, ``max_files_per_trigger=1`` processes the
    dumps one micro-batch each, in arrival order.
    """
    events = stream_table(spark, folder, "hfp_events", max_files_per_trigger)
    run_until_caught_up(start_extract_stream(events, output_dir, checkpoint))
    return sinks.read_groups(spark, output_dir)


# Running counts ------------------------------------------------------------

def streaming_route_counts(spark: SparkSession, folder: str, output_dir: str,
                           checkpoint: str) -> DataFrame:
    """Stateful running counts per (oday, route, event_type), upserted per batch.

    The aggregation state (one count per key) lives in the checkpoint; each
    batch emits the keys it changed ("update" mode), which replace those
    keys in the count table's next snapshot.
    """
    events = stream_table(spark, folder, "hfp_events")
    counts = (events.where(F.col("route").isNotNull() & F.col("event_type").isNotNull()
                           & not_null_or_nan("oday"))
              .groupBy(oday_date().alias("oday"), "route", "event_type")
              .agg(F.count(F.lit(1)).alias("n")))
    keys = ["oday", "route", "event_type"]

    def merge(prev: DataFrame | None, changed: DataFrame) -> DataFrame:
        if prev is None:
            return changed
        kept = prev.drop("v").join(changed.select(*keys), keys, "left_anti")
        return kept.unionByName(changed)

    q = (counts.writeStream.outputMode("update").foreachBatch(upsert_per_batch(output_dir, merge))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return current_counts(spark, output_dir)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The count table's latest snapshot."""
    table = read_version(spark, output_dir)
    if table is None:
        return spark.createDataFrame([], "oday date, route string, event_type string, n bigint")
    return table.select("oday", "route", "event_type", "n")


# Latest positions ------------------------------------------------------------

def streaming_latest_position(spark: SparkSession, folder: str, output_dir: str,
                              checkpoint: str) -> DataFrame:
    """Each batch reduces its reports to one per vehicle and upserts them.

    The reduction is a maximum over a total order, so the table does not
    depend on arrival order, and a late report older than the stored one
    changes nothing.
    """
    q = (stream_table(spark, folder, "hfp_events").writeStream
         .foreachBatch(upsert_per_batch(output_dir, L.merge_latest))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    table = read_version(spark, output_dir)
    if table is None:
        return L.present_latest(L.reduce_latest(L.position_candidates(
            spark.read.parquet(f"{folder.rstrip('/')}/hfp_events.parquet").limit(0))))
    return L.present_latest(table.drop("v"))


# Parse problems ---------------------------------------------------------------

def streaming_parse_problems(spark: SparkSession, folder: str, output_dir: str,
                             checkpoint: str) -> DataFrame:
    """Parse arriving dump text; typed rows and problems go to separate sinks."""
    def parse(batch: DataFrame, batch_id: int) -> None:
        clean = checkpointed(dump_text.cleaned_tokens(batch))
        write_batch(dump_text.typed_rows(clean, keep=("source_file", "line_no")),
                    f"{output_dir}/typed", batch_id)
        write_batch(dump_text.problems_from(clean), f"{output_dir}/problems", batch_id)

    q = (stream_table(spark, folder, "dump_lines").writeStream.foreachBatch(parse)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_batches(spark, f"{output_dir}/problems",
                        "source_file string, line_no int, column string, expected string, actual string"
                        ).drop("batch")


# Archive ingest -----------------------------------------------------------------

ARCHIVE_LOG_SCHEMA = "csv_name string, blob_url string, n_lines bigint"


def streaming_archive_ingest(spark: SparkSession, folder: str, archive_dir: str, output_dir: str,
                             checkpoint: str,
                             feeds: tuple[tuple[str, str], ...] = FEED_PAIRS) -> DataFrame:
    """Watch the object listing and copy each new well-formed hourly dump once.

    Dumps of the same name in several storage regions are copied each. Per
    batch: qualifying objects not in the archive listing and not copied by an
    earlier batch are planned, copied (gzip, one folder per dump) and
    then committed in the log; a replayed batch plans and copies again into
    a new attempt, and only committed attempts count as copied. The log holds
    each dump's number of lines. Dumps with bytes but no lines yet are named
    in a warning and kept in a pending table, which each later batch and each
    restart tries again. Restarts log what they copy under negative batch ids.
    """
    archive_dir = archive_dir.rstrip("/")
    copies = f"{output_dir}/copies"
    log = f"{output_dir}/log"
    pending = f"{output_dir}/pending"
    feed_map = F.create_map(*[x for f, q in feeds for x in (F.lit(f), F.lit(q))])
    pattern = r"^csv/(" + "|".join(f for f, _ in feeds) + r")/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv$"
    archive_files = spark.read.parquet(f"{folder.rstrip('/')}/archive_files.parquet")
    dump_lines = spark.read.parquet(f"{folder.rstrip('/')}/dump_lines.parquet")
    events = spark.read.parquet(f"{folder.rstrip('/')}/hfp_events.parquet")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        objects = (batch.where(F.col("blob_name").rlike(pattern))
                   .select(F.concat(F.element_at(feed_map, F.regexp_extract("blob_name", pattern, 1)),
                                    F.lit("_"), F.regexp_extract("blob_name", pattern, 2),
                                    F.lit(".csv")).alias("csv_name"),
                           "blob_url", "last_modified", "size_bytes"))
        waiting = read_batches(spark, pending, objects_schema).where(F.col("batch") < batch_id).drop("batch")
        ingest(objects.unionByName(waiting), copied_before_batch(spark, log, batch_id), batch_id)

    listed = held_names(archive_files)

    def ingest(objects: DataFrame, copied: DataFrame, batch_id: int) -> None:
        todo = (objects.withColumn("local_path", F.concat(F.lit(archive_dir + "/"), "csv_name"))
                .join(listed, F.col("local_path") == F.col("_held"), "left_anti")
                .join(copied, "blob_url", "left_anti").groupBy("csv_name", "blob_url")
                .agg(F.min(F.struct("last_modified", "size_bytes")).alias("_first"))
                .select("csv_name", F.col("blob_url").alias("full_url"), "_first.size_bytes", "_first.last_modified"))
        todo = checkpointed(todo)
        lines, typed = I.rows_of_dumps(dump_lines, todo), I.rows_of_dumps(events, todo)
        plan = checkpointed(I.count_lines(todo, lines, typed))
        found = F.coalesce(F.expr("n_lines > 0 or size_bytes = 0"), F.lit(False))
        missing = plan.where(~found)
        I.warn_of(missing, "csv_name", "dumps have bytes but no lines yet and stay pending")
        if batch_id >= 0:  # what a restart tries again is in the table already
            write_batch(missing.select("csv_name", F.col("full_url").alias("blob_url"), "last_modified", "size_bytes"),
                        pending, batch_id)
        planned = write_attempt(plan.where(found).select("csv_name", F.col("full_url").alias("blob_url"), "n_lines"),
                                log, "batch", batch_id)
        I.copy_with_lines(plan, lines, typed, f"{copies}/batch={batch_id}/{planned.rsplit('/', 1)[1]}")
        commit_attempt(spark, log, planned)

    kinds = dict(spark.read.parquet(f"{folder.rstrip('/')}/source_blobs.parquet").dtypes)
    objects_schema = (f"csv_name string, blob_url string, last_modified {kinds['last_modified']}, "
                      f"size_bytes {kinds['size_bytes']}")
    waiting = read_batches(spark, pending, objects_schema).drop("batch")
    if not waiting.isEmpty():
        first = committed_attempts(spark, log, "batch").agg(F.min("batch")).first()[0]
        ingest(waiting, copied_before_batch(spark, log), min(first or 0, 0) - 1)

    q = (stream_table(spark, folder, "source_blobs").writeStream.foreachBatch(ingest_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_batches(spark, log, ARCHIVE_LOG_SCHEMA).select("csv_name", "blob_url")


def copied_before_batch(spark: SparkSession, log: str, batch_id: int | None = None) -> DataFrame:
    """``blob_url`` of the objects copied by earlier batches, or by all without ``batch_id``."""
    earlier = F.lit(True) if batch_id is None else F.col("batch") < batch_id
    return read_batches(spark, log, ARCHIVE_LOG_SCHEMA).where(earlier).select("blob_url")
