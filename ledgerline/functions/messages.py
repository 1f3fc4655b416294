"""Rejection messages shown to a submitter: a message, a blank line, then details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message texts, word for word as submitters see them.
AMOUNT_MESSAGE = 'In sheet "{sheet}" on row {row}: the value "{value}" in column "{label}" => value should be type of number (numeric/decimal value).'
AMOUNT_DETAILS = 'Column "{label}" contains non-numeric value "{value}" at row {row}. Expected a numeric value for date columns.'
BALANCE_MESSAGE = 'Balance validation failed: sheet "RESULTADO" must equal "CONTABIL" + "FICTICIO" for every Cod/Segmentos/mês.'
MISSING_MESSAGE = "Missing required sheets in Excel file"
MISSING_DETAILS = "The following sheets are required but were not found: "


def _fill(template: str, **parts: Column) -> Column:
    """Fill ``{name}`` slots of a template with column values."""
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            pieces.append(F.lit(head))
        pieces.append(F.coalesce(parts[name].cast("string"), F.lit("")))
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def issue_text(message: Column, details: Column) -> Column:
    return F.concat(message, F.lit("\n\n"), details)


def amount_text(sheet: Column, row: Column, value: Column, label: Column) -> Column:
    parts = dict(sheet=sheet, row=row, value=value, label=label)
    return issue_text(_fill(AMOUNT_MESSAGE, **parts), _fill(AMOUNT_DETAILS, **parts))


def balance_text(report: Column) -> Column:
    return issue_text(F.lit(BALANCE_MESSAGE), report)


def missing_text(names: Column) -> Column:
    return issue_text(F.lit(MISSING_MESSAGE), F.concat(F.lit(MISSING_DETAILS), F.array_join(names, ", ")))
