"""Workbook files to sheet rows, in parallel across files and their sheets.

The input is a binary-file listing (``path``, ``content``, and optionally
``modification_time``), as ``spark.read.format("binaryFile")`` yields it or
as a table stores it. Executors first list the sheets of each file, then read
each sheet in a task of its own, row by row; so a file with large sheets is
not read by one task alone. A fault in any sheet rejects the file whole: its
rows are left out and one row tells the error.

``to_batch`` turns decoded files into the three batch tables, so files are
validated by exactly the same jobs as submitted workbooks.
"""

from __future__ import annotations

from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import xlsx
from ledgerline.sources.fs import saved
from ledgerline.sources.xlsx import Sheet, SheetRow, list_sheets, read_sheet

DECODED = (
    "submission_id bigint, path string, sheet_index int, sheet_name string, row_num int, cells array<string>, "
    "uncached array<int>, read_error string"
)

_DECODED_ARROW = pa.schema(
    [
        ("submission_id", pa.int64()),
        ("path", pa.string()),
        ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_num", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("uncached", pa.list_(pa.int32())),
        ("read_error", pa.string()),
    ]
)


def file_name(path: "F.Column") -> "F.Column":
    """Last segment of a path."""
    return F.regexp_extract(path, r"[^/\\]*$", 0)


def is_workbook_name(path: "F.Column") -> "F.Column":
    """Only names ending in lower-case ``.xlsx`` are read."""
    return F.coalesce(file_name(path).endswith(".xlsx"), F.lit(False))


# Rows per output batch: what a task holds of a decoded workbook at a time.
OUTPUT_BATCH_ROWS = 20_000


def _as_batch(file_id: int, path: str, rows: list, error: str | None = None) -> pa.RecordBatch:
    columns = {name: [getattr(r, name) for r in rows] for name in ("sheet_index", "sheet_name", "row_num", "cells", "uncached")}
    same = {"submission_id": file_id, "path": path, "read_error": error}
    return pa.RecordBatch.from_pydict({**columns, **{c: [v] * len(rows) for c, v in same.items()}}, schema=_DECODED_ARROW)


SHEETS = "submission_id bigint, path string, content binary, index int, name string, part string, strings string, error string"


def _list_batches(batches):
    """A row per sheet with the file it is in, or one with the error of a file that can't be opened."""
    schema = pa.schema([
        ("submission_id", pa.int64()), ("path", pa.string()), ("content", pa.binary()), ("index", pa.int32()),
        *[(c, pa.string()) for c in ("name", "part", "strings", "error")],
    ])
    for batch in batches:
        for file_id, path, content in zip(*(batch.column(c) for c in ("submission_id", "path", "content"))):
            row = {"submission_id": file_id.as_py(), "path": path.as_py()}
            try:
                found = [{**row, "content": content.as_py(), **vars(sheet)} for sheet in list_sheets(content.as_py())]
                out = pa.RecordBatch.from_pylist(found, schema)
            except Exception as e:  # any undecodable file becomes one error row
                out = pa.RecordBatch.from_pylist([{**row, "index": 0, "error": f"{type(e).__name__}: {e}"}], schema)
            yield out


def _decode_batches(batches):
    """The rows of each sheet, up to its first fault."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            file_id, path = row["submission_id"], row["path"]
            if row["error"] is not None:
                yield _as_batch(file_id, path, [SheetRow(0, None, None, None, None)], row["error"])
                continue
            try:
                sheet = Sheet(row["index"], row["name"], row["part"], row["strings"])
                for rows in batched(read_sheet(row["content"], sheet), OUTPUT_BATCH_ROWS):
                    yield _as_batch(file_id, path, rows)
            except Exception as e:
                yield _as_batch(file_id, path, [SheetRow(row["index"], None, None, None, None)], f"{type(e).__name__}: {e}")


def with_submission_ids(files: DataFrame) -> DataFrame:
    """The workbooks of a listing, each with an id of its path and content.

    A corrected file under an old path is therefore a submission of its own,
    and a file seen before is the same one.
    """
    return files.where(is_workbook_name(F.col("path"))).withColumn("submission_id", F.xxhash64("path", "content"))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode every ``.xlsx`` file of a listing: sheet markers (``row_num`` null), rows, or an error row."""
    named = with_submission_ids(files).select("submission_id", "path", "content")
    _ship_decoder()
    sheets = named.mapInArrow(_list_batches, SHEETS)
    # Dealt out in turn, so the sheets of one file go to different tasks.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    decoded = saved(sheets.repartition(tasks).mapInArrow(_decode_batches, DECODED), "decoded-sheets")
    faults = decoded.where(F.col("read_error").isNotNull())
    first = faults.groupBy("submission_id", "path").agg(F.min_by("read_error", "sheet_index").alias("read_error"))
    errors = first.select(*[F.col(f.name) if f.name in first.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in decoded.schema])
    return decoded.join(first, ["submission_id", "path"], "left_anti").select(*decoded.columns).unionAll(errors)


def _ship_decoder() -> None:
    """Send the decoder with the task closure, so executors need not have the package installed."""
    import sys

    for module in (xlsx, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def workbook_scan(files: DataFrame) -> DataFrame:
    """One text row per non-empty physical sheet row, header row included, under the sheet's real name.

    Formula cells without a cached value are null here.
    """
    decoded = decode_files(files)
    cells = F.transform(
        F.col("cells"),
        lambda c, i: F.when(F.array_contains(F.coalesce(F.col("uncached"), F.array().cast("array<int>")), i), F.lit(None)).otherwise(c),
    )
    return decoded.where(F.col("row_num").isNotNull() | F.col("read_error").isNotNull()).select(
        "path", "sheet_index", "sheet_name", "row_num", cells.alias("cells"), "read_error"
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Binary-file listing of a landing folder, searched recursively."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def to_batch(submissions: DataFrame, decoded: DataFrame):
    """Submission tables for decoded files: each file is one submission.

    ``submissions`` lists the files (``submission_id``, ``path``,
    ``modification_time`` and the ``team_id`` they are sent for, or null).
    Row 1 of a sheet gives its headers and rows 2 and up its data rows.
    Returns ``(submissions, workbook_sheets, sheet_rows)``.
    """
    sid = "submission_id"
    submissions = submissions.select(
        sid,
        F.col("team_id").cast("smallint"),
        file_name(F.col("path")).alias("file_name"),
        F.lit(None).cast("string").alias("submitted_by"),
        F.col("modification_time").cast("timestamp").alias("submitted_at"),
    )
    markers = decoded.where(F.col("row_num").isNull() & F.col("read_error").isNull()).select(
        sid, "sheet_index", "sheet_name"
    )
    headers = decoded.where(F.col("row_num") == 1).select(sid, "sheet_index", F.col("cells").alias("headers"))
    sheets = markers.join(headers, ["submission_id", "sheet_index"], "left").select(
        "submission_id", "sheet_index", "sheet_name", "headers", F.lit(None).cast("string").alias("read_error")
    )
    errors = decoded.where(F.col("read_error").isNotNull()).select(
        sid, F.lit(0).alias("sheet_index"), F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("array<string>").alias("headers"), "read_error",
    )
    workbook_sheets = sheets.unionByName(errors)
    sheet_rows = decoded.where(F.col("row_num") >= 2).select(sid, "sheet_index", "row_num", "cells")
    return submissions, workbook_sheets, sheet_rows

