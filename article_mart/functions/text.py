"""Text cleaning as built-in Column expressions.

A raw export field is cleaned in two steps: a value that is exactly one of the
NA tokens becomes NULL (compared before any trimming), then Unicode whitespace
is stripped from both ends and an empty result becomes NULL.  Inner whitespace
and every other character, U+200B included, are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 placeholder texts that CSV readers take as missing values, the empty
# string included.  Matching is exact and case-sensitive.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 code points that Python's str.strip() removes: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in WHITESPACE) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c) -> Column:
    """True where the value is exactly one of the NA tokens."""
    return _col(c).isin(*NA_TOKENS)


def strip_whitespace(c) -> Column:
    """Remove the Unicode whitespace code points from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(sql_literal(t) for t in NA_TOKENS)
_WS_SQL = sql_literal(WHITESPACE)


def clean_text_sql(c: str) -> str:
    """SQL of ``clean_text`` over the column expression ``c``."""
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE nullif(btrim({c}, {_WS_SQL}), '') END"


def clean_text(c) -> Column:
    """NA token to NULL, then strip Unicode whitespace; an empty result is NULL."""
    if isinstance(c, str):
        return F.expr(clean_text_sql(f"`{c}`"))
    stripped = strip_whitespace(c)
    return F.when(~is_na_token(c), F.nullif(stripped, F.lit(""))).cast("string")


def is_blank(c) -> Column:
    """Non-empty and made only of Unicode whitespace."""
    c = _col(c)
    return (F.length(c) > 0) & (F.length(strip_whitespace(c)) == 0)


def is_padded(c) -> Column:
    """Not NULL, not an NA token, not blank, but starting or ending with whitespace."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~is_na_token(c)
        & ~is_blank(c)
        & (strip_whitespace(c) != c)
    )


def whitespace_class() -> str:
    """A Java regex character class matching the cleaning whitespace."""
    return _WS_CLASS


def duckdb_clean_sql(c: str) -> str:
    """Reference SQL (DuckDB) of ``clean_text`` over the column expression ``c``."""
    tokens = ", ".join("'" + t + "'" for t in NA_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE nullif(trim({c}, '{WHITESPACE}'), '') END"
