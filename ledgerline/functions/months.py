"""Month headers such as ``Jan/25``, ``Fev / 2025`` or ``DEZ/99``.

A month header is three ASCII letters, optional white space, a slash,
optional white space and a two- or four-digit year, and nothing else. The
letters abbreviate a month in Portuguese or English, in any case. Two-digit
years follow the POSIX ``%y`` rule: 69-99 are 19xx and 00-68 are 20xx.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITE_SPACE
from ledgerline.spec import DEFAULT_SPEC, SubmissionSpec

MONTH_HEADER = f"^[A-Za-z]{{3}}{WHITE_SPACE}*/{WHITE_SPACE}*(?:[0-9]{{2}}|[0-9]{{4}})$"


def is_month_header(label: Column) -> Column:
    """True when a trimmed header names a month column."""
    return F.coalesce(label.rlike(MONTH_HEADER), F.lit(False))


def month_number(label: Column, spec: SubmissionSpec = DEFAULT_SPEC) -> Column:
    """1-12 for a known month abbreviation, else null."""
    names = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in spec.month_names.items()))
    return F.try_element_at(names, F.lower(F.substring(label, 1, 3)))


def month_year(label: Column) -> Column:
    digits = F.regexp_extract(label, r"([0-9]+)$", 1)
    y = digits.try_cast("int")
    return (
        F.when(F.length(digits) == 4, y)
        .when(y >= 69, y + 1900)
        .otherwise(y + 2000)
    )


def month_date(label: Column, spec: SubmissionSpec = DEFAULT_SPEC) -> Column:
    """First day of the month a month header names, null for unknown letters."""
    m = month_number(label, spec)
    return F.when(is_month_header(label) & m.isNotNull(), F.make_date(month_year(label), m, F.lit(1)))
