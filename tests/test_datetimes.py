import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import datetimes as D

UTC = dt.timezone.utc


def _utc(spark, col):
    """Timestamp as UTC wall-clock text, independent of the Python process zone."""
    return F.to_csv(F.struct(col.alias("t")), {"timeZone": "UTC",
                                                "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"})


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "America/Los_Angeles"])
def test_known_conversions(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1600657201019.0, 1600646400000.0)], "tst double, oday double")
        ts = D.millis_to_timestamp_col("tst")
        row = df.select(F.when(ts.isNotNull(), _utc(spark, ts)).alias("t"),
                        D.millis_to_date_col("oday").alias("d")).first()
        assert row.t == "2020-09-21 03:00:01.019"
        assert row.d == dt.date(2020, 9, 21)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_negative_null_and_nan(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (float("nan"),)], "x double")
    ts = D.millis_to_timestamp_col("x")
    rows = df.select(F.when(ts.isNotNull(), _utc(spark, ts)).alias("t"),
                     D.millis_to_date_col("x").alias("d")).collect()
    assert (rows[0].t, rows[0].d) == ("1969-12-31 23:59:59.999", dt.date(1969, 12, 31))
    assert rows[1].t is None and rows[1].d is None
    assert rows[2].t is None and rows[2].d is None


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "America/Los_Angeles"])
def test_formatted_text_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1600657201001.0, 1616902200019.0, 1600646400000.0)],
                                   "a double, tst double, oday double")
        out = D.format_datetime_columns(D.cast_datetime_columns(df, ["a", "tst"], ["oday"])).first()
        assert out.a == "2020-09-21T03:00:01.001Z"
        assert out.tst == "2021-03-28T03:30:00.019Z"
        assert out.oday == "2020-09-21"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_non_numeric_input_is_an_error(spark):
    df = spark.createDataFrame([("1600646400000",)], "tst string")
    with pytest.raises(TypeError):
        D.millis_to_timestamp(df, "tst")
    with pytest.raises(TypeError):
        D.millis_to_date(df, "tst")


def test_casting_twice_fails(spark):
    df = spark.createDataFrame([(1600657201019.0, 1600646400000.0)], "tst double, oday double")
    once = D.cast_datetime_columns(df)
    with pytest.raises(TypeError):
        D.cast_datetime_columns(once)


def test_cast_keeps_names_positions_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 1600657201019.0, "x", 1600646400000.0)],
                               "a int, tst double, b string, oday double")
    out = D.cast_datetime_columns(df)
    assert out.columns == ["a", "tst", "b", "oday"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "timestamp", "string", "date"]
    none = spark.createDataFrame([(1, "x")], "a int, b string")
    assert D.cast_datetime_columns(none) is none
    upper = spark.createDataFrame([(1.0,)], "TST double")
    assert D.cast_datetime_columns(upper) is upper


def test_name_in_both_lists_is_an_error(spark):
    df = spark.createDataFrame([(1.0,)], "tst double")
    with pytest.raises(ValueError):
        D.cast_datetime_columns(df, ["tst"], ["tst"])


def test_format_only_touches_datetime_columns(spark):
    df = spark.createDataFrame([(1.5, None)], "x double, tst double")
    out = D.format_datetime_columns(D.cast_datetime_columns(df))
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "string"]
    assert out.first() == (1.5, None)


def test_timestamps_without_a_zone_follow_the_pattern(spark):
    df = spark.sql("select timestamp_ntz'2024-03-05 07:08:09.120' as t")
    assert D.format_datetime_columns(df).first().t == "2024-03-05T07:08:09.120Z"
