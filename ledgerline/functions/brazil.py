"""Brazilian number, currency and date text.

``R$ 1.234,50`` uses a no-break space after the symbol, ``.`` between
thousands and ``,`` before the decimals. Halves round away from zero, a minus
goes before the symbol and an amount that rounds to zero carries no sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def brl_number(x: Column) -> Column:
    """Absolute value with two decimals in Brazilian notation, e.g. ``1.234,50``."""
    r = F.round(x.cast("decimal(38,10)"), 2)
    return F.translate(F.format_number(F.abs(r), 2), ",.", ".,")


def br_number(x: Column) -> Column:
    """Signed amount with two decimals in Brazilian notation, e.g. ``-1.234,50``; zero carries no sign."""
    r = F.round(x.cast("decimal(38,10)"), 2)
    return F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), brl_number(x))


def brl(x: Column) -> Column:
    """Amount as Brazilian currency, e.g. ``-R$ 1.234,50``."""
    r = F.round(x.cast("decimal(38,10)"), 2)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("R$" + NBSP), brl_number(x))


def br_date(d: Column) -> Column:
    """``dd/MM/yyyy``."""
    return F.date_format(d, "dd/MM/yyyy")


def br_datetime(ts: Column) -> Column:
    """``dd/MM/yyyy, HH:mm:ss`` on a 24-hour clock, in UTC as stored, whatever the session's zone.

    Seconds are added to a date without a zone, since any step through the
    session's zone would shift the hours that its clock skips or repeats.
    """
    stored = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.regexp_replace(F.substring(stored.cast("string"), 1, 19), r"(\d+)-(\d+)-(\d+) ", "$3/$2/$1, ")


def version_label(version: Column, last_updated: Column) -> Column:
    """``Version 2 - 01/02/2025, 13:04:05``, or ``Version 2`` without a time."""
    base = F.concat(F.lit("Version "), version.cast("string"))
    return F.when(last_updated.isNull(), base).otherwise(
        F.concat(base, F.lit(" - "), br_datetime(last_updated))
    )
