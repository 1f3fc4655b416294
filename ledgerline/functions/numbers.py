"""Cell text to numbers.

A cell reads as a number when, trimmed, it is a plain decimal: an optional
sign, digits with an optional fraction or a bare fraction, and an optional
exponent. Hexadecimal, thousands separators, words, ``NaN`` and ``Infinity``
are rejected before any cast, because Spark's own casts accept some of them.

``decimal_text`` extracts the trimmed number text of a cell (``""`` when there
is none) and the ``*_from`` functions derive values from that text. Most rows
hold plain numbers only, which ``plain_numbers`` finds with one match per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITE_SPACE, is_blank

DECIMAL_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PADDED_DECIMAL = f"^{WHITE_SPACE}*({DECIMAL_TEXT}){WHITE_SPACE}*$"

LEDGER_DECIMAL = "decimal(38,10)"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
_INF = float("inf")


def decimal_text(c: Column) -> Column:
    """The trimmed decimal text of a cell; ``""`` when it is no decimal, null for null."""
    return F.regexp_extract(c, _PADDED_DECIMAL, 1)


def amount_from(raw: Column, text: Column) -> Column:
    """Month cell amount from its text and ``decimal_text``: blank 0, finite decimal, else null."""
    d = text.try_cast("double")
    return (
        F.when(raw.isNull(), F.lit(0.0))
        .when(text != "", F.when(F.abs(d) < F.lit(_INF), d))
        .when(is_blank(raw), F.lit(0.0))
    )


def code_from(raw: Column, exact: Column, text: Column) -> Column:
    """Account code from its text, ``decimal_text`` and ``exact_code``.

    The value is integral when its last digit other than zero stands at or
    before the units, which the digits and the exponent tell; a text with a non-zero digit whose value rounds to zero
    (``1E-20``) is not integral, and an all-zero text (``0E40``) is 0. The
    digit test runs only for values that read as zero or do not fit.
    """
    zero_text = ~_nonzero_mantissa(text)
    whole = (
        (exact == F.floor(exact))
        & (~text.rlike("[.eE]") | _no_fraction(text))
        & (exact >= F.lit(_LONG_MIN))
        & (exact <= F.lit(_LONG_MAX))
    )
    number = (
        F.when(exact.isNull() | (exact == 0), F.when(zero_text, F.lit(0).cast("bigint")))
        .when(whole, exact.cast("bigint"))
    )
    return (
        F.when(raw.isNull(), F.lit(None).cast("bigint"))
        .when(text != "", number)
        .when(is_blank(raw), F.lit(0).cast("bigint"))
    )


def _no_fraction(text: Column) -> Column:
    """True when the exponent moves every digit other than zero before the decimal point."""
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    fraction = F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])0*(?:[eE]|$)", 1))
    zeros = F.length(F.regexp_extract(text, r"(0*)(?:\.0*)?(?:[eE].*)?$", 1))
    return F.when(fraction > 0, fraction <= exponent).otherwise(zeros >= -exponent)


def _nonzero_mantissa(text: Column) -> Column:
    """True when the digits before any exponent are not all zero."""
    return F.regexp_extract(text, r"^[+-]?[0-9]*\.?[0-9]*", 0).rlike("[1-9]")


def decimal_from(raw: Column, text: Column) -> Column:
    """Exact decimal(38,10) amount from a cell's text and ``decimal_text``: blank 0, too large or no number null."""
    zero = F.lit(0).cast(LEDGER_DECIMAL)
    exact = F.coalesce(text.try_cast(LEDGER_DECIMAL), F.when(~_nonzero_mantissa(text), zero))
    return F.when(text != "", exact).when(is_blank(raw), zero)


def exact_code(text: Column) -> Column:
    """The decimal value of code text, exact to 18 places (null when none)."""
    return F.when(text != "", text).try_cast("decimal(38,18)")


def plain_numbers(joined: Column) -> Column:
    """True when texts joined by ``;`` hold only digits, points and minus signs, and no long numbers.

    A cast reads each of them, or fails, just as the rules here do.
    """
    return F.coalesce(~joined.rlike("[^0-9.;-]|[0-9]{20}"), F.lit(False))


def short_numbers(joined: Column) -> Column:
    """True when texts joined by ``;`` are plain, below 10 billion and have four decimals at most.

    Ten thousand times the double, rounded, is then exact.
    """
    return F.coalesce(~joined.rlike(r"[^0-9.;-]|[0-9]{11}|\.[0-9]{5}"), F.lit(False))


def row_code(c: Column) -> Column:
    """``cell_code``, faster where the text is only digits."""
    return F.when(c.rlike("^[0-9]{1,18}$"), c.try_cast("bigint")).otherwise(cell_code(c))


def cell_amount(c: Column) -> Column:
    """Month cell to double: blank gives 0, a finite decimal its value, else null."""
    return amount_from(c, decimal_text(c))


def cell_code(c: Column) -> Column:
    """Account code cell to bigint.

    Null gives null, blank gives 0, an integral decimal within 64-bit range
    gives its value; anything else gives null.
    """
    t = decimal_text(c)
    return code_from(c, exact_code(t), t)


def cell_decimal(c: Column) -> Column:
    """Month cell to decimal(38,10), exactly as written, rounded half-up.

    Blank gives 0; text that is no decimal, or too large, gives null.
    """
    return decimal_from(c, decimal_text(c))
