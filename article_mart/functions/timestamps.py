"""Lenient publication-time parsing with a fixed, ordered list of formats.

Export files carry publication times in many shapes.  ``parse_published_at``
tries the formats below in order; the first that parses wins and anything else
is NULL, so a bad value never fails a load.  Offsets are converted to UTC,
zoneless text is taken as UTC, fractions are rounded half up to whole seconds
(which can move the date, even the year) and the result is a UTC wall-clock
``timestamp_ntz``.

Expressions are evaluated in a UTC session (see ``article_mart.session.use_utc``):
Spark reads zoneless text in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like text: a four-digit year, month and day, optionally a time with
# minutes or seconds and a fraction, optionally 'Z' or +hh:mm / -hh:mm.
ISO_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}"
    r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)
# Minute-precision ISO text, completed with ':00' seconds before parsing.
ISO_MINUTES = r"^(\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"

# Date-only and mail-style formats tried after ISO, in order.  Day-first text is
# reached only when month-first fails, that is when the first number exceeds 12.
DATE_FORMATS = (
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMMM d, yyyy",
    "MMM d, yyyy",
)
# Mail-style text: optionally a weekday, then a date and time with GMT or +hhmm / -hhmm.
MAIL_PATTERN = (
    r"^(?:(?:Mon|Tues?|Wed(?:nes)?|Thu(?:rs)?|Fri|Sat(?:ur)?|Sun)(?:day)?,\s*)?"
    r"\d{1,2} [A-Za-z]{3} \d{4} \d{1,2}:\d{2}:\d{2} (?:GMT|[+-]\d{4})$"
)
# Mail-style formats, tried after a leading weekday ('Tue, ') is removed.
MAIL_FORMATS = (
    "d MMM yyyy HH:mm:ss z",
    "d MMM yyyy HH:mm:ss Z",
)
LEADING_WEEKDAY = r"^[A-Za-z]{3,9},\s*"

# The range of nanosecond timestamps; values outside it are NULL.
EARLIEST = "1677-09-21 00:00:00"
LATEST_EXCLUSIVE = "2262-04-12 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """Parse text to a ``timestamp`` (instant), keeping any fraction; NULL on failure."""
    c = _col(c)
    iso_text = F.regexp_replace(c, ISO_MINUTES, "$1:00$2")
    candidates = [F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(iso_text))]
    candidates += [F.try_to_timestamp(c, F.lit(fmt)) for fmt in DATE_FORMATS]
    without_weekday = F.regexp_replace(c, LEADING_WEEKDAY, "")
    candidates += [
        F.when(c.rlike(MAIL_PATTERN), F.try_to_timestamp(without_weekday, F.lit(fmt))) for fmt in MAIL_FORMATS
    ]
    return F.coalesce(*candidates)


def round_to_second(ts) -> Column:
    """Round a timestamp half up to the whole second."""
    return F.date_trunc("second", _col(ts) + F.expr("INTERVAL 500 MILLISECONDS"))


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_published_at_sql(c: str) -> str:
    """SQL of ``parse_published_at`` over the column expression ``c``."""
    iso = (
        f"CASE WHEN {c} RLIKE {_sql_text(ISO_PATTERN)} THEN try_to_timestamp("
        f"regexp_replace({c}, {_sql_text(ISO_MINUTES)}, '$1:00$2')) END"
    )
    dates = [f"try_to_timestamp({c}, {_sql_text(f)})" for f in DATE_FORMATS]
    bare = f"regexp_replace({c}, {_sql_text(LEADING_WEEKDAY)}, '')"
    mail = f"{c} RLIKE {_sql_text(MAIL_PATTERN)}"
    mails = [f"CASE WHEN {mail} THEN try_to_timestamp({bare}, {_sql_text(f)}) END" for f in MAIL_FORMATS]
    instant = "coalesce(" + ", ".join([iso] + dates + mails) + ")"
    rounded = f"date_trunc('second', {instant} + INTERVAL 500 MILLISECONDS)"
    return (
        f"CAST(CASE WHEN {rounded} >= TIMESTAMP '{EARLIEST}' AND {rounded} < "
        f"TIMESTAMP '{LATEST_EXCLUSIVE}' THEN {rounded} END AS TIMESTAMP_NTZ)"
    )


def parse_published_at(c) -> Column:
    """Cleaned publication text to a UTC ``timestamp_ntz`` of whole seconds, or NULL."""
    if isinstance(c, str):
        return F.expr(parse_published_at_sql(f"`{c}`"))
    rounded = round_to_second(parse_instant(c))
    in_range = (rounded >= F.lit(EARLIEST).cast("timestamp")) & (
        rounded < F.lit(LATEST_EXCLUSIVE).cast("timestamp")
    )
    return F.when(in_range, rounded).cast("timestamp_ntz")


def run_stamp_text(run_stamp) -> str:
    """ISO-8601 text of a run stamp without zone; the fraction only when nonzero."""
    return run_stamp.replace(tzinfo=None).isoformat()


def duckdb_published_at_sql(c: str) -> str:
    """Reference SQL (DuckDB) of ``parse_published_at`` over the column expression ``c``.

    Zoned text is parsed as an instant and converted to UTC wall-clock time;
    zoneless text is read as UTC wall-clock time directly.
    """
    zoned = f"regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')"
    iso = (
        f"CASE WHEN regexp_matches({c}, '{ISO_PATTERN}') THEN CASE WHEN {zoned} "
        f"THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) ELSE try_cast({c} AS TIMESTAMP) END END"
    )
    bare = f"regexp_replace({c}, '{LEADING_WEEKDAY}', '')"
    candidates = [
        iso,
        f"try_strptime({c}, '%m/%d/%Y')",
        f"try_strptime({c}, '%d/%m/%Y')",
        f"try_strptime({c}, '%Y/%m/%d')",
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN try_strptime({c}, '%Y%m%d') END",
        f"try_strptime({c}, '%B %d, %Y')",
        f"try_strptime({c}, '%b %d, %Y')",
        f"try_strptime({bare}, '%d %b %Y %H:%M:%S GMT')",
        f"timezone('UTC', try_strptime({bare}, '%d %b %Y %H:%M:%S %z'))",
    ]
    parsed = "coalesce(" + ", ".join(f"CAST({x} AS TIMESTAMP)" for x in candidates) + ")"
    rounded = f"date_trunc('second', {parsed} + INTERVAL 500 MILLISECOND)"
    return (
        f"CASE WHEN {rounded} >= TIMESTAMP '{EARLIEST}' AND {rounded} < TIMESTAMP '{LATEST_EXCLUSIVE}' "
        f"THEN {rounded} END"
    )
