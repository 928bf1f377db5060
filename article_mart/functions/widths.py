"""Column width limits of the relational article table.

Slug, name and raw time text are limited to 255 characters; the other text
columns to 65,535 UTF-8 bytes.  Values are never truncated: a row over a limit
is reported or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAR_LIMIT = 255
BYTE_LIMIT = 65535

# Conformed column name -> (limit, measured in 'chars' or 'bytes').
WIDTH_LIMITS = {
    "source_id": (CHAR_LIMIT, "chars"),
    "source_name": (CHAR_LIMIT, "chars"),
    "author": (BYTE_LIMIT, "bytes"),
    "title": (BYTE_LIMIT, "bytes"),
    "description": (BYTE_LIMIT, "bytes"),
    "url": (BYTE_LIMIT, "bytes"),
    "url_to_image": (BYTE_LIMIT, "bytes"),
    "content": (BYTE_LIMIT, "bytes"),
    "raw_published_at": (CHAR_LIMIT, "chars"),
}


def measured_length(column: str) -> Column:
    """Length of a conformed column in the unit its limit uses."""
    _, unit = WIDTH_LIMITS[column]
    c = F.col(column)
    return (F.char_length(c) if unit == "chars" else F.octet_length(c)).cast("long")


def over_limit(column: str) -> Column:
    """True where the value breaks its limit; NULL never does."""
    limit, _ = WIDTH_LIMITS[column]
    return F.coalesce(measured_length(column) > limit, F.lit(False))


def any_over_limit() -> Column:
    """True where any conformed column breaks its limit."""
    result = F.lit(False)
    for column in WIDTH_LIMITS:
        result = result | over_limit(column)
    return result


def reject_over_limit(column: str) -> Column:
    """The column, or a runtime error naming it when it breaks its limit."""
    limit, unit = WIDTH_LIMITS[column]
    return F.when(
        over_limit(column),
        F.raise_error(F.lit(f"{column} exceeds {limit} {unit}")),
    ).otherwise(F.col(column))
