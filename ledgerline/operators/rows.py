"""Data rows of the required sheets: key fields and month cells, typed.

``data_rows`` is the one join of the pipeline between the large ``sheet_rows``
table and the per-sheet layouts. Everything after it is a narrow projection
(array functions over the cells) or an ``inline`` generator, so the checks,
the reconciliation and the melt all share one shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import (
    LEDGER_DECIMAL,
    cell_amount,
    cell_code,
    cell_decimal,
    plain_numbers,
    row_code,
    short_numbers,
)
from ledgerline.operators.layout import required_sheets, sheet_layouts
from ledgerline.sources.tables import Batch

CELL_FIELDS = ("position", "label", "month_date", "repeated", "raw", "value", "amount")


def _cell(pos: str) -> Column:
    return F.get(F.col("cells"), F.col(pos))


def out_of_range(value: Column, limit: float) -> Column:
    """An amount whose size, rounded to the ledger's ten decimals, reaches ``limit``."""
    # Rounding is slow and only matters close to the limit.
    return value.isNotNull() & (F.abs(value) >= F.lit(limit / 2)) & (F.abs(F.round(value, 10)) >= F.lit(limit))


def _typed_rows(batch: Batch) -> DataFrame:
    """The rows of ``data_rows`` before they are judged, with an array per field of the month cells.

    A reader of some fields only spares the work for the others.
    """

    def build():
        layouts = sheet_layouts(batch).drop("trimmed")
        # Typing a row costs far more than reading it, so the rows are dealt out by sheet first; a join
        # with many layouts reuses that partitioning.
        dealt = batch.sheet_rows.repartition("submission_id", "sheet_index")
        # Hashing the few layouts spares a sort of all rows.
        joined = dealt.join(layouts.hint("shuffle_hash"), ["submission_id", "sheet_index"], "inner")
        segments = F.array(*[F.lit(s) for s in batch.spec.segments])
        raw = F.transform("months", lambda m: F.get(F.col("cells"), m["position"]))
        keyed = joined.select(
            "submission_id", "sheet_index", "sheet_name", "row_num",
            "cod_pos", "seg_pos",
            _cell("cod_pos").alias("cod_raw"),
            F.coalesce(_cell("label_pos"), F.lit("")).alias("itens_periodo"),
            F.coalesce(_cell("seg_pos"), F.lit("")).alias("segmentos"),
            _cell("seg_pos").alias("seg_raw"),
            F.coalesce(_cell("path_pos"), F.lit("")).alias("file_paths"),
            "months", raw.alias("raw"),
        )
        filled = keyed.withColumn("filled", F.transform("raw", lambda r: F.when(r != "", r).otherwise(F.lit("0"))))
        written = filled.withColumn("joined", F.array_join("filled", ";"))
        sized = written.withColumns({"plain": plain_numbers(F.col("joined")), "short": short_numbers(F.col("joined"))}).drop("joined")
        return sized.withColumns({
            "value": F.when(F.col("plain"), F.col("filled").try_cast("array<double>")).otherwise(F.transform("raw", cell_amount)),
            "amount": F.when(F.col("plain"), F.col("filled").try_cast(f"array<{LEDGER_DECIMAL}>")).otherwise(F.transform("raw", cell_decimal)),
            "cod": row_code(F.col("cod_raw")),
            "segment_ok": F.array_contains(segments, F.col("segmentos")),
            **{c: F.col(f"months.{c}") for c in ("position", "label", "month_date", "repeated")},
        })

    return batch.memo("typed_rows", build)


def data_rows(batch: Batch) -> DataFrame:
    """Rows of required sheets of readable workbooks, with typed keys and month cells.

    ``months`` holds, per month header of the sheet in position order, the
    cell text (``raw``), its amount as a double (``value``: 0 for blank, null
    when not a finite decimal) and as the exact ``decimal(38,10)`` the text
    writes (``amount``), parsed once here for the reconciliation and the melt. ``invalid`` tells whether a
    row fails the row checks and ``too_large`` counts its amounts beyond the ledger's range, so that counts
    and eligibility never read the months again. ``short`` tells that no month repeats and all amounts are short enough to be
    added up as whole ten-thousandths. The cells of a row are read together where all are plain numbers, which is much
    faster than one by one. The raw cell list is not carried: every later step needs
    only the typed fields.
    """

    def build():
        typed = _typed_rows(batch)
        limit = batch.spec.value_limit
        ordinary = (F.array_max("value") < F.lit(limit / 2)) & (F.array_min("value") > F.lit(-limit / 2))
        judged = typed.select(
            "submission_id", "sheet_index", "sheet_name", "row_num", "cod_pos", "seg_pos", "cod_raw", "cod",
            "itens_periodo", "segmentos", "seg_raw", "file_paths",
            F.arrays_zip(*CELL_FIELDS).alias("months"),
            "segment_ok",
            (F.col("cod").isNull() | ~F.col("segment_ok") | F.exists("value", lambda v: v.isNull())).alias("invalid"),
            F.when(ordinary, F.lit(0)).otherwise(F.size(F.filter("value", lambda v: out_of_range(v, limit)))).alias("too_large"),
            (F.col("short") & ~F.coalesce(F.array_contains("repeated", True), F.lit(True))).alias("short"),
        )
        return batch.shared(judged, "rows")

    return batch.memo("data_rows", build)


def project_keys(batch: Batch) -> DataFrame:
    """The four key fields of every data row; ``cod`` coerced to an integer."""
    return data_rows(batch).select(
        "submission_id", "sheet_index", "row_num", "cod", "itens_periodo", "segmentos", "file_paths", "segment_ok"
    )


def month_cells(batch: Batch, *fields: str) -> DataFrame:
    """One row per data row and month header, with the keys of the row and these fields of the cell."""
    if batch.save_rows or "data_rows" in batch.derived:
        rows = data_rows(batch).withColumns({f: F.col(f"months.{f}") for f in fields})
    else:
        rows = _typed_rows(batch)
    return rows.select(
        "submission_id", "sheet_name", "sheet_index", "row_num",
        "cod", "segmentos", "itens_periodo", "file_paths", "segment_ok",
        F.inline(F.arrays_zip(*fields)),
    )


def coerce_amounts(batch: Batch) -> DataFrame:
    """Every month cell as a number: blank gives 0, a non-number gives null."""
    return month_cells(batch, "position", "label", "raw", "value").select(
        "submission_id", "sheet_index", "row_num", "position", "label", "raw", "value"
    )


def union_sheets(batch: Batch) -> DataFrame:
    """Data rows of all required sheets stacked, each tagged with its sheet name."""
    sheets = required_sheets(batch).select("submission_id", "sheet_index", "sheet_name")
    return batch.sheet_rows.join(sheets, ["submission_id", "sheet_index"], "inner").select(
        "submission_id", "sheet_name", "sheet_index", "row_num", "cells"
    )


def unpivot_months(batch: Batch) -> DataFrame:
    """One row per month cell with the keys, label and date, zeros and nulls kept."""
    return month_cells(batch, "position", "label", "month_date", "value").select(
        "submission_id", "sheet_name", "sheet_index", "row_num", "position",
        "cod", "segmentos", "itens_periodo", "file_paths", "label", "month_date", "value",
    )


def drop_zero_cells(batch: Batch) -> DataFrame:
    """Month cells that carry an amount: neither null nor zero; negatives stay."""
    return unpivot_months(batch).where(F.col("value").isNotNull() & (F.col("value") != 0))


def cell_numbers(batch: Batch) -> DataFrame:
    """Every distinct code and month cell text with the number each rule reads it as."""
    rows = data_rows(batch)
    codes = rows.select(F.col("cod_raw").alias("text"))
    amounts = rows.select(F.explode(F.transform("months", lambda m: m["raw"])).alias("text"))
    texts = codes.unionByName(amounts).where(F.col("text").isNotNull()).distinct()
    return texts.select(
        "text",
        cell_amount(F.col("text")).alias("as_amount"),
        cell_code(F.col("text")).alias("as_code"),
    )

