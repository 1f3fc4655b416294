"""From landing folders and review decisions to the ledger, with reruns, restarts and rejections."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from builders import BatchBuilder
from ledgerline.operators import checks
from ledgerline.plans.files import publish_workbook_files
from ledgerline.sources.stores import LedgerStore
from ledgerline.sources.tables import TEAMS, WORKBOOK_FILES
from ledgerline.sources.workbooks import decode_files, workbook_scan
from xlsx_writer import golden_workbook, workbook_bytes

AT = dt.datetime(2025, 6, 1, 8)


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def files(spark, *items):
    return spark.createDataFrame([(p, AT, len(c), c) for p, c in items], WORKBOOK_FILES)


def with_broken_last_sheet(workbook: bytes) -> bytes:
    """The workbook with its last sheet cut short, as a failed upload might leave it (made up for the test)."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as old, zipfile.ZipFile(out, "w") as new:
        sheets = sorted((n for n in old.namelist() if "worksheets/" in n and n.endswith(".xml")), key=lambda n: (len(n), n))
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[: len(data) * 3 // 4] if name == sheets[-1] else data)
    return out.getvalue()


def test_a_fault_in_the_last_sheet_gives_one_error_row(spark):
    scanned = workbook_scan(files(spark, ("a.xlsx", with_broken_last_sheet(golden_workbook())))).collect()
    assert len(scanned) == 1 and scanned[0].read_error.startswith("ParseError")


def with_cell(text: str, row: str = "9") -> bytes:
    """A workbook with one more row in its first sheet (damage made up for the test)."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(golden_workbook())) as old, zipfile.ZipFile(out, "w") as new:
        first = min((n for n in old.namelist() if "worksheets/" in n), key=lambda n: (len(n), n))
        for name in old.namelist():
            data = old.read(name)
            if name == first:
                cell = f'<row r="{row}"><c t="inlineStr"><is><t>{text}</t></is></c></row></sheetData>'
                data = data.replace(b"</sheetData>", cell.encode())
            new.writestr(name, data)
    return out.getvalue()


def test_damaged_files_are_one_error_row_each_beside_a_good_one(spark):
    landed = [
        ("good.xlsx", golden_workbook()), ("half.xlsx", with_cell("_xD83D_")), ("pair.xlsx", with_cell("_xD83D__xDE00_")),
        ("far.xlsx", with_cell("x", "99999999999")), ("zero.xlsx", with_cell("x", "0")), ("letters.xlsx", with_cell("x", "a")),
        ("cut.xlsx", golden_workbook()[:500]),
    ]
    rows = workbook_scan(files(spark, *landed)).collect()
    errors = {r.path: r.read_error.split(":")[0] for r in rows if r.read_error}
    assert errors == {
        "half.xlsx": "UnicodeDecodeError", "far.xlsx": "WorkbookError", "zero.xlsx": "WorkbookError", "letters.xlsx": "ValueError",
        "cut.xlsx": "BadZipFile",
    }
    counts = {p: sum(r.path == p for r in rows) for p, _ in landed}
    assert counts == {**dict.fromkeys(errors, 1), "good.xlsx": 21, "pair.xlsx": 22}
    assert [r.cells for r in rows if r.path == "pair.xlsx" and r.row_num == 9] == [["\U0001f600"]]


def test_sheets_of_one_file_are_read_by_several_tasks(spark):
    sheets = [(f"Sheet {i}", [[str(i)] * 3] * 50) for i in range(5)]
    decoded = decode_files(files(spark, ("large.xlsx", workbook_bytes(sheets))))
    assert decoded.where("row_num IS NOT NULL").count() == 250
    # Each task that read something wrote a file.
    assert len(decoded.inputFiles()) == 5


def test_files_reach_the_ledger_once(spark, work):
    teams = spark.createDataFrame([(3, "Equipe 3", None), (4, "Equipe 4", None)], TEAMS)
    store = LedgerStore(spark, f"{work}/ledger")
    landed = [
        ("landing/equipe_03/b.xlsx", golden_workbook()), ("landing/equipe_03/a.xlsx", golden_workbook()),
        ("landing/equipe_99/c.xlsx", golden_workbook()), ("landing/d.xlsx", golden_workbook()),
        ("landing/equipe_04/e.xlsx", golden_workbook((1, 2, 3))), ("landing/equipe_04/f.xlsx", b"text"),
    ]
    expected = [
        ("landing/d.xlsx", None, False, "unknown_team", None, 0),
        ("landing/equipe_03/a.xlsx", "Equipe 3", True, None, 1, 17),
        ("landing/equipe_03/b.xlsx", "Equipe 3", True, None, 2, 17),
        ("landing/equipe_04/e.xlsx", "Equipe 4", False, "imbalance", None, 0),
        ("landing/equipe_04/f.xlsx", "Equipe 4", False, "unreadable_file", None, 0),
        ("landing/equipe_99/c.xlsx", None, False, "unknown_team", None, 0),
    ]
    for run in ("first", "again"):
        assert found(publish_workbook_files(files(spark, *landed), teams, store, f"{work}/{run}")) == expected
        assert store.read().count() == 34
    # A corrected file under an old path is news.
    corrected = files(spark, ("landing/equipe_04/e.xlsx", golden_workbook()))
    assert found(publish_workbook_files(corrected, teams, store, f"{work}/corrected"), "version", "inserted_rows") == [(1, 17)]


def test_rows_of_a_sheet_without_headers_have_key_issues(spark):
    batch = BatchBuilder().submission(1, 0, [("RESULTADO", None, [["1", "x"]])]).batch(spark)
    assert found(checks.issues(batch).where("rule = 'invalid_key'"), "field", "row_num") == [("Cod", 2), ("Segmentos", 2)]
