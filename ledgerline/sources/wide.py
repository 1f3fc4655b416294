"""Wide tables: one column per header, as a CSV export or a spreadsheet-shaped table has them.

``wide_to_batch`` turns such a table into the sheet list and the text rows
the validation jobs read, so wide extracts are judged by the same rules as
decoded workbooks. ``unpivot_wide`` and ``union_wide`` are the long and
stacked shapes of wide sheets, and ``month_columns`` turns a month map
(such as the staged view's) back into one column per month label.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.spec import DEFAULT_SPEC, SubmissionSpec

# Month header pattern for column names, matched when the plan is built: three letters,
# a slash and a two- or four-digit year, white space allowed around the slash.
_MONTH_NAME = re.compile(r"[A-Za-z]{3}\s*/\s*(?:[0-9]{2}|[0-9]{4})")


def wide_to_batch(
    wide: DataFrame,
    submission_col: str = "submission_id",
    sheet_col: str = "sheet_name",
    row_col: str = "row_num",
    spec: SubmissionSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, DataFrame]:
    """``(workbook_sheets, sheet_rows)`` for a wide table with one row per sheet row.

    Every column other than the three named ones is a header, in column
    order; cells are the values as text (null stays null). Sheets are
    numbered in the required order, other sheets after them by name.
    """
    headers = [c for c in wide.columns if c not in (submission_col, sheet_col, row_col)]
    cells = F.array(*[F.col(f"`{h}`").cast("string") for h in headers])
    order = F.array_position(F.array(*[F.lit(s) for s in spec.required_sheets]), F.col(sheet_col))
    sheets = wide.select(
        F.col(submission_col).cast("bigint").alias("submission_id"), F.col(sheet_col).alias("sheet_name")
    ).distinct()
    ranked = sheets.select(
        "submission_id", "sheet_name",
        F.dense_rank().over(
            _window(F.when(order > 0, order).otherwise(F.lit(len(spec.required_sheets) + 1)), F.col("sheet_name"))
        ).cast("int").alias("sheet_index"),
    )
    workbook_sheets = ranked.select(
        "submission_id", "sheet_index", "sheet_name",
        F.array(*[F.lit(h) for h in headers]).alias("headers"),
        F.lit(None).cast("string").alias("read_error"),
    )
    rows = wide.select(
        F.col(submission_col).cast("bigint").alias("submission_id"), F.col(sheet_col).alias("sheet_name"),
        F.col(row_col).cast("int").alias("row_num"), cells.alias("cells"),
    ).join(ranked, ["submission_id", "sheet_name"], "inner")
    return workbook_sheets, rows.select("submission_id", "sheet_index", "row_num", "cells")


def _window(*order: Column):
    from pyspark.sql import Window

    return Window.partitionBy("submission_id").orderBy(*order)


def month_headers(columns: list[str]) -> list[str]:
    """The column names that are month headers, in order."""
    return [c for c in columns if _MONTH_NAME.fullmatch(c.strip())]


def unpivot_wide(wide: DataFrame, keys: list[str], months: list[str] | None = None) -> DataFrame:
    """One row per key row and month column: ``month`` (the label) and ``value``, nulls as 0."""
    months = months if months is not None else month_headers([c for c in wide.columns if c not in keys])
    long = wide.select(*keys, *[F.col(f"`{m}`").cast("double").alias(m) for m in months]).unpivot(
        keys, months, "month", "value"
    )
    return long.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))


def union_wide(frames: list[DataFrame]) -> DataFrame:
    """Stack wide sheets by column name; a month one sheet lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def month_columns(df: DataFrame, map_col: str, labels: list[str]) -> DataFrame:
    """Replace a label-to-value map with one column per label, in the given order."""
    rest = [c for c in df.columns if c != map_col]
    return df.select(*rest, *[F.col(map_col)[lbl].alias(lbl) for lbl in labels])

