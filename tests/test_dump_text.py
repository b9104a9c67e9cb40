"""Dump text parsing against a plain-Python reading of the same lines."""
import csv
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake.schema import RAW_COLUMNS, RAW_TYPES
from fleetlake.sources import dump_text

TRUE = {"T", "TRUE", "true", "True", "1"}
FALSE = {"F", "FALSE", "false", "False", "0"}


def py_field(text, kind):
    """(value, bad) of one trimmed field; None for missing."""
    t = text.strip()
    if t in ("", "NA"):
        return None, False
    if kind == "string":
        return t, False
    if kind == "int":
        ok = re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31
        return (int(t), False) if ok else (None, True)
    if kind == "double":
        try:
            return float(t), False
        except ValueError:
            return None, True
    if t in TRUE:
        return True, False
    if t in FALSE:
        return False, False
    return None, True


def py_parse(rows):
    """Brute-force reading: (typed rows, problems) from (source_file, line_no, line)."""
    typed, problems = [], []
    for src, no, line in rows:
        if not line.strip():
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True, skipinitialspace=True))
        if len(fields) != len(RAW_COLUMNS):
            problems.append((src, no, "field_count", "44", str(len(fields))))
            continue
        values = []
        for name, text in zip(RAW_COLUMNS, fields):
            v, bad = py_field(text, RAW_TYPES[name])
            values.append(v)
            if bad:
                expected = {"int": "integer", "double": "double", "boolean": "logical"}[RAW_TYPES[name]]
                problems.append((src, no, name, expected, text.strip()))
        typed.append((src, no, *values))
    return typed, problems


def _norm(row):
    return tuple(repr("NaN" if isinstance(v, float) and v != v else v) for v in row)


LINE = ("0.25,1112,1,1,-30,0,true,DOC,2,268,Lentoasema,true,00:06:00,journey,1191,60.111592,112,GPS,"
        "25.023008,bus,1000269,0,1709942400000,499,1002,1002,1710032163762,1112,1112,1,0.0,00:06,"
        "1000268,60.112,25.023,/hfp/,v2,1710022088,1710022088707,1002/201,uuid-1,201,201,2")


def _fields(**changes):
    f = next(csv.reader([LINE]))
    for k, v in changes.items():
        f[RAW_COLUMNS.index(k)] = v
    return ",".join(f)


# Made-up dump lines for the test, including deliberately malformed ones.
EDGE_LINES = [
    _fields(headsign='"Harbour, east"'),
    _fields(headsign='"Stop ""A"""'),
    _fields(event_type=" VP ", route="1006 3"),
    _fields(route="0105", drst="T", is_ongoing="0"),
    _fields(desi="550B", odo="1.5", veh="2147483648", drst="yes"),
    _fields(oday="NaN", tst="NA", dir=""),
    LINE + ",extra",
    LINE.rsplit(",", 1)[0],
    "",
    "   ",
]


def test_edge_lines_match_brute_force(spark):
    rows = [("file:/d/x.csv", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    typed, problems = py_parse(rows)
    got = sorted(_norm(r) for r in dump_text.parse_lines(df).collect())
    assert got == sorted(_norm(r) for r in typed)
    got_p = sorted(tuple(r) for r in dump_text.parse_problems(df).collect())
    assert got_p == sorted(problems)


def test_edge_values(spark):
    rows = [("f", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    by_no = {r.line_no: r for r in dump_text.parse_lines(df).collect()}
    assert by_no[1].headsign == "Harbour, east"
    assert by_no[2].headsign == 'Stop "A"'
    assert by_no[3].event_type == "VP" and by_no[3].route == "1006 3"
    assert by_no[4].route == "0105" and by_no[4].drst is True and by_no[4].is_ongoing is False
    bad = by_no[5]
    assert (bad.desi, bad.odo, bad.veh, bad.drst) == (None, None, None, None)
    assert bad.uuid == "uuid-1"
    assert by_no[6].dir is None and by_no[6].tst is None and by_no[6].oday != by_no[6].oday
    assert set(by_no) == {1, 2, 3, 4, 5, 6}


def test_subset_binds_all_positions(spark):
    rows = [("f", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    sub = dump_text.parse_lines(df, columns=["tst", "route"], keep=())
    full = dump_text.parse_lines(df).select("tst", "route")
    assert sub.columns == ["tst", "route"]
    assert sorted(map(_norm, sub.collect())) == sorted(map(_norm, full.collect()))
    with pytest.raises(ValueError):
        dump_text.parse_lines(df, columns=["nope"])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_table_matches_brute_force(spark, sf):
    lines = spark.read.parquet(f"{data_folder(sf)}/dump_lines.parquet")
    rows = [tuple(r) for r in lines.select("source_file", "line_no", "line").collect()]
    typed, problems = py_parse(rows)
    got = sorted(_norm(r) for r in dump_text.parse_lines(lines).collect())
    assert got == sorted(_norm(r) for r in typed)
    got_p = sorted(tuple(r) for r in dump_text.parse_problems(lines).collect())
    assert got_p == sorted(problems)


def test_reads_plain_and_gzip_files(spark, scratch):
    import gzip
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(LINE + "\n")
    with gzip.open(f"{scratch}/b.csv.gz", "wt") as f:
        f.write(LINE + "\n" + LINE + "\n")
    lines = dump_text.read_dump_files(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv.gz"])
    parsed = dump_text.parse_lines(lines)
    counts = {r.source_file.rsplit("/", 1)[1]: r["count"]
              for r in parsed.groupBy("source_file").count().collect()}
    assert counts == {"a.csv": 1, "b.csv.gz": 2}
    assert parsed.where(F.col("route") == "1112").count() == 3


def test_files_carry_line_numbers(spark, scratch):
    import gzip
    rows = [("x", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    with gzip.open(f"{scratch}/d.csv.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(EDGE_LINES) + "\n")
    lines = dump_text.read_dump_files(spark, f"{scratch}/d.csv.gz")
    _, want = py_parse(rows)
    got = sorted((r.line_no, r.column, r.expected, r.actual) for r in dump_text.parse_problems(lines).collect())
    assert got == sorted((p[1], p[2], p[3], p[4]) for p in want)


def test_parsing_and_conversion_without_ansi(spark):
    from fleetlake.functions import datetimes as D
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = [("f", i + 1, line) for i, line in enumerate(EDGE_LINES)]
        df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
        typed, problems = py_parse(rows)
        assert sorted(_norm(r) for r in dump_text.parse_lines(df).collect()) == sorted(map(_norm, typed))
        assert sorted(tuple(r) for r in dump_text.parse_problems(df).collect()) == sorted(problems)
        nums = spark.createDataFrame([(float("nan"),), (None,), (-1.0,)], "x double")
        got = nums.select(D.millis_to_date_col("x").alias("d")).collect()
        assert [r.d for r in got][:2] == [None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
