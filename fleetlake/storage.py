"""Where jobs put what they write when the caller names no folder.

Jobs that must materialise output (extracts, archive copies, stream
checkpoints, lineage cuts) write below the shared folder the cluster names
in ``spark.checkpoint.dir``, never to a machine-local temporary folder. Only
a local-mode session without that setting gets a scratch folder of its own,
since there the local disk is the only storage there is.
"""
from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster session must name one; a local-mode session without one gets
    a fresh scratch folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-local-"))
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Used where one intermediate feeds several branches of a plan, so it is
    computed once, and a lost executor does not send the job back to the scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Append-only commits -----------------------------------------------------------
#
# A unit of output (a micro-batch, a table snapshot) is written to a fresh
# folder ``<key>=<value>/attempt=<id>`` and then committed by adding a marker
# under ``_commits``. Readers see only committed attempts, one per key value
# (all committed attempts of a key value hold the same rows, because the
# work that produced them is deterministic). A retried or replayed unit adds
# a new attempt; nothing written earlier is ever overwritten or removed.

def _attempt_id() -> str:
    # A letter first, so folder names are never read back as numbers.
    return "a" + uuid.uuid4().hex[:16]


def new_attempt(table_dir: str, key: str, value: int) -> str:
    """The folder for a new attempt of ``key=value`` below ``table_dir``."""
    return f"{table_dir}/{key}={value}/attempt={_attempt_id()}"


def write_attempt(df: DataFrame, table_dir: str, key: str, value: int) -> str:
    """Write ``df`` as a new attempt of ``key=value`` below ``table_dir``; returns its folder."""
    path = new_attempt(table_dir, key, value)
    df.write.parquet(path)
    return path


def commit_attempt(spark: SparkSession, table_dir: str, path: str) -> None:
    """Mark an attempt folder that is completely written as committed."""
    rel = path[len(table_dir):].strip("/")
    spark.createDataFrame([(True,)], "committed boolean").write.parquet(
        f"{table_dir}/_commits/{rel}")


def committed_attempts(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """One committed attempt per key value: columns ``<key>``, ``attempt``."""
    try:
        marks = spark.read.parquet(f"{table_dir}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], f"{key} int, attempt string")
    return marks.groupBy(key).agg(F.max("attempt").alias("attempt"))


def read_committed(spark: SparkSession, table_dir: str, key: str, schema: str) -> DataFrame:
    """All committed rows of a table written by attempts, with the ``<key>`` column."""
    chosen = committed_attempts(spark, table_dir, key)
    try:
        data = spark.read.parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {key} int")
    return data.join(chosen, [key, "attempt"], "left_semi").drop("attempt")
