"""Tidying grouped extracts that reruns have appended to.

A rerun adds files to the groups that are there, so a group ends up in many
files with rows repeated. Compaction writes all groups anew, one file each, as
the next version below ``_tidy`` in the extract's folder, and commits it when
it is complete. Until then readers get the version before, also after a
failure. Nothing is removed: old versions, and the files that the extract began
with, can go once no reader uses them.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schema import extract_schema
from fleetlake.sinks.csv import GROUP_KEYS, grouped_text, read_groups
from fleetlake.storage import commit_attempt, committed_attempts, new_attempt


def current_groups(spark: SparkSession, extract_dir: str) -> str:
    """The folder to read an extract's groups from, and to append to: its newest complete version."""
    return _current(spark, extract_dir)[0]


def _current(spark: SparkSession, extract_dir: str) -> tuple[str, int]:
    tidy = f"{extract_dir}/_tidy"
    newest = committed_attempts(spark, tidy, "version").orderBy(F.desc("version")).first()
    return (f"{tidy}/version={newest.version}/attempt={newest.attempt}", newest.version) if newest else (extract_dir, 0)


def compact_groups(spark: SparkSession, extract_dir: str, schema: T.StructType | None = None,
                   keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Leave each group with one gzip CSV that holds each distinct row once.

    Returns the keys with ``rows_before`` and ``rows_after``. An extract that is
    tidy already stays as it is. Rows appended while this runs are not taken
    over, so let appending jobs wait.
    """
    schema, keys = schema or extract_schema(), list(keys)
    # Values stay the text that they are in the files.
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    folder, version = _current(spark, extract_dir)
    rows = read_groups(spark, folder, as_text, keys)
    files = rows.select(*keys, F.input_file_name().alias("file")).groupBy(*keys).agg(F.count_distinct("file").alias("n"))
    if version == 0 or not files.where("n > 1").isEmpty():
        text, options, parts = grouped_text(rows, keys)
        tidy = new_attempt(f"{extract_dir}/_tidy", "version", version + 1)
        # Each group is one file, so one task; repeats are removed in that same task.
        (text.repartition(*parts).dropDuplicates()
         .write.options(**options).partitionBy(*parts).csv(tidy))
        commit_attempt(spark, f"{extract_dir}/_tidy", tidy)
    else:
        tidy = folder
    none = F.lit(0).cast("bigint")
    before = rows.select(*keys, F.lit(1).alias("before"), none.alias("after"))
    after = read_groups(spark, tidy, as_text, keys).select(*keys, none.alias("before"), F.lit(1).alias("after"))
    return (before.unionByName(after).groupBy(*[F.col(k).cast(schema[k].dataType).alias(k) for k in keys])
            .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")))
