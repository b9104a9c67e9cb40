"""Property test: random dump lines parse as the plain-Python reader reads them."""
import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.schema import RAW_FIELDS
from fleetlake.sources import dump_text
from test_dump_text import _norm, py_parse

_text = st.text(alphabet=list('ab ,"xyzÄö1-.'), max_size=8) | st.just("NA")


def _field(kind):
    ints = st.integers(-2**31, 2**31 - 1).map(str) | st.sampled_from(["2147483648", "1.5", "550B", ""])
    doubles = (st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr)
               | st.sampled_from(["NaN", "Inf", "-Inf", "1e5", "", "NA", "1.5d", "x"]))
    bools = st.sampled_from(["T", "F", "TRUE", "FALSE", "true", "false", "True", "False", "1", "0",
                             "yes", "", "NA"])
    pick = {"int": ints, "double": doubles, "boolean": bools, "string": _text}[kind]
    return st.tuples(pick, st.sampled_from(["", " "]), st.sampled_from(["", " "])).map(
        lambda t: t[1] + t[0] + t[2] if t[0] and "," not in t[0] and '"' not in t[0] else t[0])


# Made-up rows: every field random within its type, with malformed values mixed in.
ROW = st.tuples(*[_field(kind) for _, kind in RAW_FIELDS])
EXTRA = st.sampled_from([0, 0, 0, 1, -1])


def _line(fields, extra):
    fields = list(fields)
    if extra > 0:
        fields.append("x")
    elif extra < 0:
        fields.pop()
    buf = io.StringIO()
    csv.writer(buf, quotechar='"', doublequote=True, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.large_base_example,
                                                                 HealthCheck.data_too_large])
@given(st.lists(st.tuples(ROW, EXTRA), min_size=20, max_size=40))
def test_random_lines(spark, rows):
    lines = [("f", i + 1, _line(r, e)) for i, (r, e) in enumerate(rows)]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    typed, problems = py_parse(lines)
    assert sorted(map(_norm, dump_text.parse_lines(df).collect())) == sorted(map(_norm, typed))
    assert sorted(tuple(r) for r in dump_text.parse_problems(df).collect()) == sorted(problems)
