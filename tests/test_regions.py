"""Runs over several storage regions, and runs that share an output folder."""
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake import jobs


def _made_up_regions(spark, n):
    """Made-up listing and events: region i lists hours 0 to i of one date, with one event in every hour."""
    hours = spark.range(n).select(F.concat(F.lit("https://r"), "id", F.lit(".example.net/d/")).alias("storage_url"),
                                  "id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    name = F.format_string("csv/VehiclePosition/2024-03-05-%02d.csv", "h")
    hours = hours.select("*", name.alias("blob_name"), F.concat("storage_url", name).alias("blob_url"))
    events = hours.select(F.col("blob_url").alias("source_file"), F.lit("1056").alias("route"), F.lit(1).alias("dir"),
                          F.lit("VP").alias("event_type"), F.lit(1709596800000.0).alias("oday"))
    return hours.where("h <= id"), events


def test_two_dates_share_groups(spark, scratch):
    folder, out = data_folder("odd"), f"{scratch}/out"
    one = jobs.daily_extract(spark, folder, "2024-03-05", output_dir=out).count()
    both = jobs.daily_extract(spark, folder, "2024-03-06", output_dir=out).count()
    assert 0 < one < both == one + jobs.daily_extract_rows(spark, folder, "2024-03-06").count()
