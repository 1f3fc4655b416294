"""Text clean-up expressions.

Spark's ``trim`` removes only ASCII spaces. Submitted workbooks and sign-in
forms carry tabs, no-break spaces and other Unicode blanks, so trimming here
uses the Unicode White_Space set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, next line (U+0085) and every space, line or paragraph separator.
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_EDGES = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
_BLANK = f"^{WHITE_SPACE}*$"


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _EDGES, "")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def clean_id(c: Column) -> Column:
    """A login id as stored ids are compared: trimmed, then lower-cased."""
    return F.lower(unicode_trim(c))
