"""Text-based jobs against the plain-Python reading of the dump lines."""
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake import jobs
from fleetlake.operators.filters import extract_filter
from fleetlake.schema import EXTRACT_COLUMNS, RAW_COLUMNS
from fleetlake.sources.dump_text import parse_problems, rows_with_problems
from test_dump_text import py_parse

EPOCH = dt.datetime(1970, 1, 1)


def ts_text(ms):
    if ms is None or ms != ms:
        return None
    ms = int(round(ms))
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}Z"


def date_text(ms):
    if ms is None or ms != ms:
        return None
    return (dt.date(1970, 1, 1) + dt.timedelta(days=int(ms // 86_400_000))).isoformat()


def _key(row):
    # Numbers compare by value: -0.0 is written as 0 and reads back as 0.0.
    return tuple(repr(v + 0.0 if isinstance(v, float) else v) for v in row)


def _lines(spark, sf):
    lines = spark.read.parquet(f"{data_folder(sf)}/dump_lines.parquet")
    return [tuple(r) for r in lines.select("source_file", "line_no", "line").collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_text_extract_matches_brute_force(spark, sf):
    folder = data_folder(sf)
    listed = {r[0] for r in spark.read.parquet(f"{folder}/source_blobs.parquet").select("blob_url").collect()}
    urls = {u for u in listed if re.search(rf"/csv/(VehiclePosition|OtherEvent)/{jobs.DEFAULT_TEXT_DATE}-\d\d\.csv$", u)}
    typed, _ = py_parse([r for r in _lines(spark, sf) if r[0] in urls])
    want = []
    for row in typed:
        rec = dict(zip(["source_file", "line_no"] + RAW_COLUMNS, row))
        if (rec["route"] in ("1056", "1059") and rec["event_type"] in ("VP", "DOO", "DOC", "PDE", "ARS")
                and rec["oday"] is not None and rec["oday"] == rec["oday"] and rec["dir"] is not None):
            rec["oday"], rec["tst"] = date_text(rec["oday"]), ts_text(rec["tst"])
            want.append(tuple(rec[c] for c in EXTRACT_COLUMNS))
    got = [tuple(r) for r in jobs.daily_extract_from_text(spark, folder).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_filtering_parsed_rows_parses_each_line_once(spark):
    lines = spark.read.parquet(f"{data_folder('sf0.001')}/dump_lines.parquet")
    kept = rows_with_problems(lines, EXTRACT_COLUMNS).where(
        F.col("complete") & extract_filter(["1056"], ["VP"]) | (F.size("problems") > 0))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    counted = parse_problems(lines).groupBy().count()
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_convert_round_trip(spark, sf):
    typed, _ = py_parse(_lines(spark, sf))
    want = []
    for row in typed:
        rec = dict(zip(["source_file", "line_no"] + RAW_COLUMNS, row))
        rec["received_at"], rec["tst"] = ts_text(rec["received_at"]), ts_text(rec["tst"])
        rec["oday"] = date_text(rec["oday"])
        want.append(tuple(rec[c] for c in ["source_file"] + RAW_COLUMNS))
    got = [tuple(r) for r in jobs.convert_dumps(spark, data_folder(sf)).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))
