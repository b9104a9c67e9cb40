"""DuckDB expressions shared by the SQL statements of what the queries return.

The statements state what a query returns, over views named like the
parquet tables; tests run them in DuckDB and compare with the Spark result.
"""


def valid(x: str) -> str:
    """A double that is present and not NaN."""
    return f"({x} IS NOT NULL AND NOT isnan({x}))"


def ms_date(x: str) -> str:
    """UTC date of epoch milliseconds."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE DATE '1970-01-01' + CAST(floor({x} / 86400000) AS INTEGER) END)"


def ms_ts(x: str) -> str:
    """UTC timestamp of epoch milliseconds."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE make_timestamp(CAST(round({x} * 1000) AS BIGINT)) END)"


def ts_text(x: str) -> str:
    return f"strftime({ms_ts(x)}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def date_text(x: str) -> str:
    return f"strftime({ms_date(x)}, '%Y-%m-%d')"


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


ROUTES = in_list(["1056", "1059"])
TYPES = in_list(["VP", "DOO", "DOC", "PDE", "ARS"])
EXTRACT_FILTER = f"route IN {ROUTES} AND event_type IN {TYPES} AND {valid('oday')} AND dir IS NOT NULL"
EXTRACT_SELECT = (
    f"event_type, route, dir, oper, veh, {date_text('oday')} AS oday, start, stop, "
    f"{ts_text('tst')} AS tst, tsi, loc, lat, long, spd, odo, drst, occu"
)


def dump_urls(date: str, prefixes=("csv/VehiclePosition", "csv/OtherEvent")) -> str:
    """Subquery of the 24 hourly URLs per prefix of a date, for every listed region."""
    values = ", ".join(f"('{p}')" for p in prefixes)
    return (
        "(SELECT regexp_replace(r.storage_url, '/$', '') || '/' || p.prefix || '/' || "
        f"'{date}-' || lpad(CAST(h.range AS VARCHAR), 2, '0') || '.csv' AS url "
        "FROM (SELECT DISTINCT storage_url FROM source_blobs) r, "
        f"(VALUES {values}) p(prefix), range(24) h)"
    )


def available_rows(date: str) -> str:
    """Rows of a date's listed dumps."""
    return (f"(SELECT * FROM hfp_events WHERE source_file IN {dump_urls(date)} "
            "AND source_file IN (SELECT blob_url FROM source_blobs))")
