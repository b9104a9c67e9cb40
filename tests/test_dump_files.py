"""All 44 columns survive a round trip through headerless gzip dump files."""
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake.schema import RAW_COLUMNS
from fleetlake.sources import dump_text


def _key(row):
    return tuple(repr(v + 0.0 if isinstance(v, float) else v) for v in row)


def test_gzip_dump_round_trip(spark, scratch):
    events = spark.read.parquet(f"{data_folder('odd')}/hfp_events.parquet")
    dumps = events.withColumn("dump", F.regexp_extract("source_file", r"/csv/(.*)\.csv$", 1))
    (dumps.select(*RAW_COLUMNS, F.regexp_replace("dump", "/", "_").alias("dump"))
     .write.partitionBy("dump")
     .options(header="false", quote='"', escape='"', nullValue="", emptyValue="",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", compression="gzip")
     .csv(f"{scratch}/dumps"))
    lines = dump_text.read_dump_files(spark, f"{scratch}/dumps/*/*.csv.gz")
    parsed = dump_text.parse_lines(lines, keep=())
    assert dump_text.parse_problems(lines).count() == 0
    trimmed = events.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c)
                              for c, t in events.dtypes if c in RAW_COLUMNS])
    trimmed = trimmed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                               for c, t in trimmed.dtypes])
    assert sorted(map(_key, parsed.collect())) == sorted(map(_key, trimmed.select(*RAW_COLUMNS).collect()))
