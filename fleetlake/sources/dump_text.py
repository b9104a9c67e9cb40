"""Parsing headerless dump text into the fixed 44-column schema.

Each line is split on commas outside double quotes (a doubled quote inside a
quoted field is one quote), fields are trimmed, and empty or ``NA`` fields are
missing. Every field is then checked against its type; a field that does not
parse becomes null and its row is kept, while the bad field is reported in a
side table. Lines without exactly 44 fields give no row and are reported.

All of it is built from JVM-side expressions (``from_csv``, regular
expressions, ``try_cast``), so parsing stays inside whole-stage code
generation and scales with the number of partitions of the line table.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.schema import RAW_COLUMNS, RAW_FIELDS, RAW_TYPES

N_FIELDS = len(RAW_FIELDS)

# Accepted spellings of logical values.
TRUE_TOKENS = ["T", "TRUE", "true", "True", "1"]
FALSE_TOKENS = ["F", "FALSE", "false", "False", "0"]

# Missing-value spellings besides the empty field.
NA_TOKENS = ["NA"]

# Spellings of special doubles accepted besides plain numbers.
DOUBLE_SPECIALS = ["NaN", "Inf", "-Inf", "+Inf", "Infinity", "-Infinity", "+Infinity"]
_DIGITS_AND_POINT = [str(d) for d in range(10)] + ["."]
# A quoted section, including doubled quotes inside it.
_QUOTED_RE = r'"(?:[^"]|"")*"'

TYPE_NAMES = {"int": "integer", "double": "double", "boolean": "logical", "string": "string"}

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}
_TOKEN_SCHEMA = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted.

    Only lines holding a quote need the quoted sections removed first.
    """
    def commas(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    quoted = commas(F.regexp_replace(line, _QUOTED_RE, ""))
    return (F.when(F.instr(line, '"') > 0, quoted).otherwise(commas(line)) + 1).cast("int")


def _clean(token: Column) -> Column:
    """Trimmed token with empty and NA spellings turned into null."""
    t = F.trim(token)
    return F.when(~(t.isin(NA_TOKENS) | (t == "")), t)


def typed_value(token: Column, kind: str) -> Column:
    """The token converted to its type, null when it does not parse."""
    if kind == "string":
        return token
    if kind == "int":
        # try_cast already rejects fractions, exponents, other digit sets and overflow.
        return token.try_cast("int")
    if kind == "double":
        # try_cast also takes Java's type suffixes (1.5d) and lower-case inf/nan;
        # a number must end in a digit or a point, or be one of the special spellings.
        last = F.substring(token, -1, 1)
        plain = last.isin(*_DIGITS_AND_POINT) | token.isin(*DOUBLE_SPECIALS)
        return F.when(plain, token.try_cast("double"))
    if kind == "boolean":
        return (F.when(token.isin(TRUE_TOKENS), F.lit(True))
                .when(token.isin(FALSE_TOKENS), F.lit(False)))
    raise ValueError(kind)


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_n_fields`` and a ``_tok`` struct of 44 cleaned text tokens.

    Blank lines are dropped here; they carry neither rows nor problems.
    """
    line = F.col(line_col)
    return (lines.where(~is_blank(line))
            .withColumn("_n_fields", field_count(line))
            .withColumn("_tok", F.from_csv(line, _TOKEN_SCHEMA, _CSV_OPTIONS)))


def _cleaned(tok: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Cleaned text of all 44 fields as plain columns ``_c_<name>``.

    Kept as its own projection so that each field is trimmed once; the type
    checks that follow refer to the cleaned column several times.
    """
    return tok.select(*keep, "_n_fields",
                      *[_clean(F.col(f"_tok.`{c}`")).alias(f"_c_{c}") for c in RAW_COLUMNS])


def parse_lines(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                keep: Sequence[str] = ("source_file", "line_no"),
                line_col: str = "line") -> DataFrame:
    """Typed rows of every line with exactly 44 fields, bad fields null.

    ``keep`` names input columns carried in front of the parsed ones.
    ``columns`` selects a subset of the 44 fields in the order asked; all 44
    positions are still bound, so a bad field outside the subset changes
    nothing.
    """
    keep = [k for k in keep if k in lines.columns]
    return typed_rows(_cleaned(tokenize(lines, line_col), keep), columns, keep)


def typed_rows(clean: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
               keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows from a cleaned-token table (see ``cleaned_tokens``)."""
    unknown = [c for c in columns if c not in RAW_TYPES]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return (clean.where(F.col("_n_fields") == N_FIELDS)
            .select(*keep, *[typed_value(F.col(f"_c_{c}"), RAW_TYPES[c]).alias(c) for c in columns]))


def cleaned_tokens(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no"),
                   line_col: str = "line") -> DataFrame:
    """Non-blank lines split and cleaned: ``keep`` columns, ``_n_fields`` and ``_c_<name>`` text.

    Both the typed rows and the problem report can be derived from it, so a
    job that needs both splits each line once.
    """
    keep = [k for k in keep if k in lines.columns]
    return _cleaned(tokenize(lines, line_col), keep)


def parse_problems(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per malformed field or wrong field count.

    Columns: source_file, line_no, column, expected, actual. Only fields that
    are present (not empty or NA) but fail their type are reported.
    """
    keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    return problems_from(_cleaned(tokenize(lines, line_col), keep), keep)


def _problems() -> Column:
    """The problems of a line of a cleaned-token table, as an array of (column, expected, actual)."""
    checks = []
    for name, kind in RAW_FIELDS:
        if kind == "string":
            continue
        token = F.col(f"_c_{name}")
        bad = token.isNotNull() & typed_value(token, kind).isNull()
        checks.append(F.when(bad, F.struct(F.lit(name).alias("column"),
                                           F.lit(TYPE_NAMES[kind]).alias("expected"),
                                           token.alias("actual"))))
    count_problem = F.struct(F.lit("field_count").alias("column"),
                             F.lit(str(N_FIELDS)).alias("expected"),
                             F.col("_n_fields").cast("string").alias("actual"))
    return F.when(F.col("_n_fields") != N_FIELDS, F.array(count_problem)).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull()))


def problems_from(clean: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The problem report from a cleaned-token table (see ``cleaned_tokens``)."""
    keep = [k for k in keep if k in clean.columns]
    return listed_problems(_parsed_first(clean.select(*keep, _problems().alias("problems"))), keep)


def _parsed_first(rows: DataFrame) -> DataFrame:
    """``rows``, parsed before any later filter on them.

    Such a filter stops at this generator. Below it, Spark would put the
    parsing of a line into the filter once per mention of a field.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def listed_problems(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per problem of lines that carry them as an array ``problems``."""
    return (lines.select(*keep, F.explode("problems").alias("p"))
            .select(*keep, "p.column", "p.expected", "p.actual"))


def rows_with_problems(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                       keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Every non-blank line once: ``keep``, typed ``columns``, ``complete`` and ``problems``.

    ``complete`` tells whether the line has exactly 44 fields and so gives a
    row. For jobs that need both the rows and the problem report.
    """
    return _parsed_first(cleaned_tokens(lines, keep).select(
        *keep, *[typed_value(F.col(f"_c_{c}"), RAW_TYPES[c]).alias(c) for c in columns],
        (F.col("_n_fields") == N_FIELDS).alias("complete"), _problems().alias("problems")))


def read_dump_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines of dump files (plain or gzip) as ``source_file, line_no, line``.

    The file name comes from the scan's hidden metadata column, so files of
    different feeds that share a name stay apart. Lines are numbered from 1
    within each file in scan order (splits of a file are read in order, and
    the row id grows with split and position); the numbering window holds
    one file, an hour of one feed.
    """
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_pos")))
    w = Window.partitionBy("source_file").orderBy("_pos")
    return raw.select("source_file", F.row_number().over(w).cast("int").alias("line_no"), "line")
