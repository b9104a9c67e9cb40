"""Loading new dump text into the typed event history, each event once.

The history is a growing parquet table of ``source_file`` and the 44 typed
fields. A load reads only the identifiers of the events it holds, and only
appends: rows that are there stay as they are. Lines that can't be told apart
from others (no identifier, or the wrong number of fields) are quarantined.
What a load adds is worked out and stored before anything is appended, so a
repeated load, also after a failure, adds what is missing and nothing twice.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlake.schema import RAW_COLUMNS
from fleetlake.sources.dump_text import rows_with_problems
from fleetlake.storage import checkpointed

PLACE = ["source_file", "line_no"]


def quarantined_lines(spark, history_dir: str) -> DataFrame:
    """Quarantined lines of all loads: ``source_file``, ``line_no``, ``reason``."""
    try:
        return spark.read.parquet(f"{history_dir}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], "source_file string, line_no int, reason string")


def start_history(events: DataFrame, history_dir: str) -> None:
    """Begin a history below ``history_dir`` with typed events that are at hand already."""
    events.select("source_file", *RAW_COLUMNS).write.parquet(f"{history_dir}/events")


def load_dumps(lines: DataFrame, history_dir: str) -> DataFrame:
    """Add the events of dump text to the history that ``start_history`` began; returns counts per dump.

    An event is held if its ``uuid`` is in the history or on an earlier line
    (by dump name, then line number). Blank lines don't count. Columns:
    ``source_file``, ``n_lines``, ``n_quarantined``, ``n_held``, ``n_added``.
    """
    spark, lines = lines.sparkSession, lines.select(*PLACE, "line")
    reason = (F.when(~F.col("complete"), F.lit("field count")).when(F.col("uuid").isNull(), F.lit("no identifier")))
    parsed = checkpointed(rows_with_problems(lines).drop("problems").withColumn("reason", reason))
    # An identifier on very many lines is one row per partition before the shuffle.
    first = parsed.where("reason is null").groupBy("uuid").agg(F.min(F.struct(*PLACE)).alias("at")).select("uuid", "at.*")
    held = (spark.read.parquet(f"{history_dir}/events").select("uuid")
            .join(first.select("uuid"), "uuid", "left_semi").distinct())
    added = checkpointed(first.join(held, "uuid", "left_anti"))

    bad = parsed.where("reason is not null").select(*PLACE, "reason")
    checkpointed(bad.join(quarantined_lines(spark, history_dir).select(*PLACE), PLACE, "left_anti")) \
        .write.mode("append").parquet(f"{history_dir}/quarantine")
    (parsed.join(added, ["uuid", *PLACE]).select("source_file", *RAW_COLUMNS)
     .write.mode("append").parquet(f"{history_dir}/events"))

    counts = parsed.groupBy("source_file").agg(F.count("*").alias("n_lines"), F.count("reason").alias("n_quarantined"))
    new = added.groupBy("source_file").agg(F.count("*").alias("n_added"))
    n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_lines", "n_quarantined", "n_added")}
    return (lines.select("source_file").distinct().join(counts, "source_file", "left").join(new, "source_file", "left")
            .select("source_file", n["n_lines"].alias("n_lines"), n["n_quarantined"].alias("n_quarantined"),
                    (n["n_lines"] - n["n_quarantined"] - n["n_added"]).alias("n_held"), n["n_added"].alias("n_added")))
