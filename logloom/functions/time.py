"""Request-time parsing.

Request servers write the local wall time with milliseconds followed by a
zone, for example ``2024-01-01 12:00:00.999 -0700``.  The zone is spelled in
several ways across servers: ``+hhmm``, ``+hh:mm``, ``Z``, ``UTC``, ``GMT`` and
``GMT+hh:mm`` (either sign).  Anything else (no zone, no or longer fraction,
impossible dates, junk) yields null; the row itself is kept.

The wall time is parsed as UTC with an explicit zone in the text, so the
session time zone never plays a part, and the zone offset is subtracted
afterwards.  Everything stays in Spark expressions and whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted request-time layout: wall time, exactly three fraction digits, one
# space, then one of the zone spellings listed above.
REQUEST_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\d{3} "
    r"(Z|UTC|GMT|GMT[+-]\d{2}:\d{2}|[+-]\d{2}:\d{2}|[+-]\d{4})\z"
)
_OFFSET_PATTERN = r"([+-])(\d{2}):?(\d{2})$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_offset_minutes(c) -> Column:
    """Offset east of UTC, in minutes, of an accepted request-time string.

    ``Z``, ``UTC`` and ``GMT`` are 0; ``-05:00`` is -300.  Null when the text
    does not follow the accepted layout or the offset is out of range
    (hours above 23 or minutes above 59).  One regular-expression test
    validates the text; the fixed-width parts are then cut out by position.
    """
    c = _as_col(c)
    zone = F.substring(c, 25, 16)
    signed = F.when(zone.startswith("GMT"), F.substring(zone, 4, 16)).otherwise(zone)
    hours = F.substring(signed, 2, 2).try_cast("int")
    minutes = F.substring(signed, -2, 2).try_cast("int")
    offset = F.when(F.substring(signed, 1, 1) == "-", -1).otherwise(1) * (hours * 60 + minutes)
    return F.when(
        c.rlike(REQUEST_TIME_PATTERN),
        F.when(zone.isin("Z", "UTC", "GMT"), F.lit(0)).when((hours < 24) & (minutes < 60), offset),
    ).cast("int")


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of a zoned request-time string, fraction dropped.

    The zone written in the text decides; no other column is consulted.
    """
    c = _as_col(c)
    utc_wall = F.try_to_timestamp(
        F.concat(F.substring(c, 1, 19), F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")
    )
    return (F.unix_seconds(utc_wall) - zone_offset_minutes(c).cast("long") * 60).cast("long")


def duckdb_epoch_seconds(expr: str) -> str:
    """The same parse written for DuckDB, used by equivalent SQL in tests."""
    pat = REQUEST_TIME_PATTERN
    return (
        "(CASE WHEN regexp_full_match({e}, '{p}') THEN "
        "CAST(epoch(try_strptime(regexp_extract({e}, '{p}', 1), '%Y-%m-%d %H:%M:%S')) AS BIGINT)"
        " - 60 * {o} END)"
    ).format(e=expr, p=pat, o=duckdb_zone_offset_minutes(expr))


def duckdb_zone_offset_minutes(expr: str) -> str:
    """DuckDB spelling of :func:`zone_offset_minutes`."""
    pat = REQUEST_TIME_PATTERN
    zone = "regexp_extract({e}, '{p}', 2)".format(e=expr, p=pat)
    hh = "CAST(NULLIF(regexp_extract({z}, '{o}', 2), '') AS INTEGER)".format(z=zone, o=_OFFSET_PATTERN)
    mm = "CAST(NULLIF(regexp_extract({z}, '{o}', 3), '') AS INTEGER)".format(z=zone, o=_OFFSET_PATTERN)
    sign = "(CASE WHEN regexp_extract({z}, '{o}', 1) = '-' THEN -1 ELSE 1 END)".format(
        z=zone, o=_OFFSET_PATTERN
    )
    return (
        "(CASE WHEN NOT regexp_full_match(coalesce({e}, ''), '{p}') THEN NULL "
        "WHEN {z} IN ('Z', 'UTC', 'GMT') THEN 0 "
        "WHEN {hh} < 24 AND {mm} < 60 THEN {s} * ({hh} * 60 + {mm}) END)"
    ).format(e=expr, p=pat, z=zone, hh=hh, mm=mm, s=sign)
