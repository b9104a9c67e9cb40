"""Names, URLs and dates of hourly dumps.

A dump of feed prefix ``P`` for hour ``HH`` of date ``D`` lives at
``<storage root>/<P>/<D>-<HH>.csv``; its archived copy is called
``<result prefix>_<D>-<HH>.csv`` (optionally gzip-compressed).
"""
from __future__ import annotations

import datetime as _dt
import os.path
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_RE = re.compile(DATE_PATTERN)

# Hourly dump object names below a storage root: csv/<Feed>/<YYYY-MM-DD>-<HH>.csv
DUMP_NAME_PATTERN = r"^csv/([A-Za-z]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})\.csv$"
# The same, at the end of a full dump URL or path.
DUMP_URL_PATTERN = r"/csv/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})\.csv$"


def validate_date(value: str | _dt.date) -> str:
    """Return a requested date as ``YYYY-MM-DD`` text or raise ValueError.

    Text must match the pattern exactly and name a real calendar date.
    """
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if not isinstance(value, str) or not _DATE_RE.match(value):
        raise ValueError(f"date must be YYYY-MM-DD text, got {value!r}")
    try:
        _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"not a real calendar date: {value!r}") from exc
    return value


def date_range(first: str, last: str) -> list[str]:
    """Inclusive list of dates between two validated ``YYYY-MM-DD`` dates."""
    a = _dt.date.fromisoformat(validate_date(first))
    b = _dt.date.fromisoformat(validate_date(last))
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def strip_trailing_slash(text: str) -> str:
    """Remove one trailing slash."""
    return text[:-1] if text.endswith("/") else text


def strip_edge_slashes(text: str) -> str:
    """Remove one leading and one trailing slash."""
    text = text[1:] if text.startswith("/") else text
    return strip_trailing_slash(text)


def dump_url(storage_root: str, blob_prefix: str, date_hour: str) -> str:
    """URL of one hourly dump."""
    return f"{strip_trailing_slash(storage_root)}/{strip_edge_slashes(blob_prefix)}/{date_hour}.csv"


def hourly_urls(storage_root: str, blob_prefix: str, date: str) -> list[str]:
    """The 24 dump URLs of one date and feed (no daylight-saving logic)."""
    return [dump_url(storage_root, blob_prefix, f"{date}-{h:02d}") for h in range(24)]


# Column-side equivalents ----------------------------------------------------

def is_valid_date_text(c: Column) -> Column:
    """True when text matches YYYY-MM-DD exactly and is a real date."""
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def strip_trailing_slash_col(c: Column) -> Column:
    return F.regexp_replace(c, "/$", "")


def strip_edge_slashes_col(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, "^/", ""), "/$", "")


def dump_url_col(root: Column, prefix: Column, date_hour: Column) -> Column:
    return F.concat(
        strip_trailing_slash_col(root), F.lit("/"), strip_edge_slashes_col(prefix),
        F.lit("/"), date_hour, F.lit(".csv"),
    )


def feed_of(source_file: Column) -> Column:
    """The feed name: the path segment after ``csv/`` in a dump URL."""
    return F.regexp_extract(source_file, r"/csv/([^/]+)/", 1)


def dump_date_of(source_file: Column) -> Column:
    """The ``D`` of a dump's ``D-HH.csv`` name (null if not a dump name)."""
    return F.nullif(F.regexp_extract(source_file, DUMP_URL_PATTERN, 2), F.lit(""))


def of_dates(source_file: Column, first: str, last: str) -> Column:
    """True for the dumps of a range of dates.

    The text that all names in the range share comes first, since the parquet
    reader can skip row groups by it, whatever the length of the range.
    """
    first, last = validate_date(first), validate_date(last)
    shared = "/" + os.path.commonprefix([first + "-", last + "-"])
    return source_file.contains(shared) & dump_date_of(source_file).between(first, last)


def dump_hour_start_millis(source_file: Column) -> Column:
    """Epoch milliseconds of the start of a dump's UTC hour."""
    d = F.to_date(dump_date_of(source_file), "yyyy-MM-dd")
    hour = F.regexp_extract(source_file, DUMP_URL_PATTERN, 3).try_cast("int")
    return (F.unix_date(d).cast("bigint") * 86_400_000) + hour.cast("bigint") * 3_600_000
