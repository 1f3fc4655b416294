"""Which workbooks can be read, which sheets count, and what their headers say.

Everything here works on the sheet list (one row per sheet), never on the
data rows, so it stays small; the data rows meet it once, in ``data_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.months import is_month_header, month_date
from ledgerline.functions.text import unicode_trim
from ledgerline.sources.tables import Batch


def _named_xlsx(file_name: Column) -> Column:
    return F.coalesce(file_name.endswith(".xlsx"), F.lit(False))


def _read_errors(batch: Batch) -> DataFrame:
    return (
        batch.workbook_sheets.where(F.col("read_error").isNotNull())
        .groupBy("submission_id")
        .agg(F.min_by("read_error", "sheet_index").alias("read_error"))
    )


def unsupported_files(batch: Batch) -> DataFrame:
    """Submissions without a readable workbook.

    ``unsupported_file`` for names not ending in lower-case ``.xlsx`` (the
    reader never opens them), ``unreadable_file`` with the decoder's error
    for workbooks that could not be decoded.
    """

    def build():
        subs = batch.submissions.select("submission_id", "file_name", _named_xlsx(F.col("file_name")).alias("ok"))
        joined = subs.join(_read_errors(batch), "submission_id", "left")
        return joined.where(~F.col("ok") | F.col("read_error").isNotNull()).select(
            "submission_id",
            "file_name",
            F.when(~F.col("ok"), F.lit("unsupported_file")).otherwise(F.lit("unreadable_file")).alias("rule"),
            F.when(F.col("ok"), F.col("read_error")).alias("detail"),
        )

    return batch.memo("unsupported_files", build)


def readable(batch: Batch) -> DataFrame:
    """Submissions whose workbook was decoded: all submission columns."""

    def build():
        named = batch.submissions.where(_named_xlsx(F.col("file_name")))
        return named.join(_read_errors(batch).select("submission_id"), "submission_id", "left_anti")

    return batch.memo("readable", build)


def required_sheets(batch: Batch) -> DataFrame:
    """Sheets of readable workbooks named exactly as a required sheet."""

    def build():
        return batch.workbook_sheets.where(
            F.col("sheet_name").isin(*batch.spec.required_sheets) & F.col("read_error").isNull()
        ).join(readable(batch).select("submission_id"), "submission_id", "left_semi")

    return batch.memo("required_sheets", build)


def select_sheets(batch: Batch) -> DataFrame:
    """Required sheets with their number of data rows (0 for a header-only sheet)."""
    counts = batch.sheet_rows.groupBy("submission_id", "sheet_index").agg(F.count(F.lit(1)).alias("data_rows"))
    return (
        required_sheets(batch)
        .select("submission_id", "sheet_index", "sheet_name")
        .join(counts, ["submission_id", "sheet_index"], "left")
        .select("submission_id", "sheet_index", "sheet_name", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))
    )


def _trimmed_headers(headers: Column) -> Column:
    return F.transform(headers, lambda h: F.coalesce(unicode_trim(h), F.lit("")))


def _header_position(trimmed: Column, name: str) -> Column:
    p = F.array_position(trimmed, F.lit(name)).cast("int")
    return F.when(p > 0, p - 1)


def sheet_layouts(batch: Batch) -> DataFrame:
    """One row per required sheet: where its key columns are and which columns are months.

    ``months`` lists every month header in position order with its date and
    whether the same label, ignoring case, already appeared to its left.
    """

    def build():
        spec = batch.spec
        sheets = required_sheets(batch).select(
            "submission_id", "sheet_index", "sheet_name", _trimmed_headers(F.col("headers")).alias("trimmed")
        )
        indexed = F.transform(F.col("trimmed"), lambda h, i: F.struct(i.alias("position"), h.alias("label")))
        months = F.filter(indexed, lambda m: is_month_header(m["label"]))
        with_months = sheets.select(
            "*",
            _header_position(F.col("trimmed"), spec.cod_header).alias("cod_pos"),
            _header_position(F.col("trimmed"), spec.label_header).alias("label_pos"),
            _header_position(F.col("trimmed"), spec.segment_header).alias("seg_pos"),
            _header_position(F.col("trimmed"), spec.path_header).alias("path_pos"),
            months.alias("m0"),
        )
        dated = F.transform(
            F.col("m0"),
            lambda m, i: F.struct(
                m["position"].alias("position"),
                m["label"].alias("label"),
                month_date(m["label"], spec).alias("month_date"),
                F.exists(
                    F.slice(F.col("m0"), 1, i),
                    lambda prev: F.lower(prev["label"]) == F.lower(m["label"]),
                ).alias("repeated"),
            ),
        )
        return batch.shared(
            with_months.select(
                "submission_id", "sheet_index", "sheet_name", "trimmed",
                "cod_pos", "label_pos", "seg_pos", "path_pos", dated.alias("months"),
            ),
            "layouts",
        )

    return batch.memo("sheet_layouts", build)


def promote_headers(batch: Batch) -> DataFrame:
    """One row per header element of each required sheet, trimmed; null becomes ``""``."""
    return sheet_layouts(batch).select(
        "submission_id", "sheet_index", F.posexplode("trimmed").alias("position", "header")
    ).select("submission_id", "sheet_index", F.col("position").cast("int"), "header")


def discover_months(batch: Batch) -> DataFrame:
    """One row per month header of each required sheet with the date it names."""
    return sheet_layouts(batch).select("submission_id", "sheet_index", F.inline("months")).select(
        "submission_id", "sheet_index", "position", "label", "month_date"
    )


def month_label_dates(batch: Batch) -> DataFrame:
    """Every distinct month header spelling of the batch, over all sheets, with its date."""
    labels = batch.workbook_sheets.select(F.explode(_trimmed_headers(F.col("headers"))).alias("label"))
    return (
        labels.where(is_month_header(F.col("label")))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("label", month_date(F.col("label"), batch.spec).alias("month_date"), "occurrences")
    )
