"""Text expressions.

``strip_edges`` removes what Python's ``str.strip()`` removes: every Unicode
white-space character plus the four separators U+001C to U+001F, at both
ends.  Spark's ``trim`` removes only the ASCII space, so the jobs use a
Java regular expression instead; it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode white space or U+001C..U+001F.
EDGE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Text without leading and trailing white space; NULL stays NULL, blank becomes ''."""
    return F.regexp_replace(_col(c), EDGE_PATTERN, "")


def capitalize_first(c: str | Column) -> Column:
    """First character upper case, the rest lower case (not per word, unlike ``initcap``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def composite_key(left: str | Column, right: str | Column, sep: str = "_") -> Column:
    """``left`` + sep + ``right`` as plain integers; NULL when either part is NULL."""
    return F.concat(_col(left).cast("bigint").cast("string"), F.lit(sep), _col(right).cast("bigint").cast("string"))


def invoice_of_key(c: str | Column, sep: str = "_") -> Column:
    """The part of a composite key before the separator."""
    return F.substring_index(_col(c), sep, 1)


def null_if_token(c: str | Column, token: str = "None") -> Column:
    """NULL where the text equals ``token``."""
    return F.nullif(_col(c), F.lit(token))


def to_text(c: str | Column, null_text: str | None = None) -> Column:
    """The value as text; NULL stays NULL unless ``null_text`` is given (e.g. 'None')."""
    text = _col(c).cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))
