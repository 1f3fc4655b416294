"""Decoding workbook files and validating them, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest

from ledgerline.plans.files import file_issues, validate_workbook_files
from ledgerline.sources.tables import WORKBOOK_FILES
from ledgerline.sources.workbooks import workbook_scan
from ledgerline.sources.xlsx import column_index, read_workbook
from ledgerline.streaming.file_validation import file_verdicts, listing_stream, start_file_validation
from xlsx_writer import golden_workbook, workbook_bytes

AT = dt.datetime(2025, 6, 1, 8, 0, 0)


def test_column_references():
    assert [column_index(r) for r in ("A1", "Z9", "AA10", "AZ3", "BA1")] == [0, 25, 26, 51, 52]


def test_decoder_reads_every_cell_kind():
    data = workbook_bytes(
        [
            ("Second", [["x"]]),
            ("Dados", [
                ["Cod", ("inline", "  padded "), ("rich", ["Ri", "ch"]), None, ("e", "#REF!")],
                (4, [1001, None, ("f", "A4*2", 2002), ("f", "SUM(A1:A3)", None), True, False, 1.5e-7]),
                (6, [None, None, None]),
            ]),
        ]
    )
    rows = list(read_workbook(data))
    assert [(r.sheet_index, r.sheet_name, r.row_num) for r in rows] == [
        (1, "Second", None), (1, "Second", 1), (2, "Dados", None), (2, "Dados", 1), (2, "Dados", 4)
    ]
    assert rows[3].cells == ["Cod", "  padded ", "Rich", None, "#REF!"]
    assert rows[4].cells == ["1001", None, "2002", "=SUM(A1:A3)", "1", "0", "1.5e-07"]
    assert rows[4].uncached == [3]


def test_decoder_rejects_non_workbooks():
    with pytest.raises(zipfile.BadZipFile):
        list(read_workbook(b"not a zip"))


def _files(spark, items):
    return spark.createDataFrame([(p, AT, len(c), c) for p, c in items], WORKBOOK_FILES)


def test_scan_and_validate_a_folder(spark, work):
    bad_balance = golden_workbook(ficticio=(45000, 20000, 4000), extra_sheet=False)
    # made-up lock file bytes, as office suites leave next to open workbooks
    items = [
        ("landing/equipe_01/envio.xlsx", golden_workbook()),
        ("landing/equipe_02/envio.xlsx", bad_balance),
        ("landing/equipe_03/~$envio.xlsx", b"\x00lock"),
        ("landing/equipe_04/envio.XLSX", golden_workbook()),
        ("landing/equipe_05/leia.txt", b"texto"),
    ]
    files = _files(spark, items)
    scanned = workbook_scan(files)
    paths = {r.path for r in scanned.collect()}
    assert paths == {"landing/equipe_01/envio.xlsx", "landing/equipe_02/envio.xlsx", "landing/equipe_03/~$envio.xlsx"}
    errors = scanned.where("read_error IS NOT NULL").collect()
    assert [(e.path, e.sheet_index, e.cells) for e in errors] == [("landing/equipe_03/~$envio.xlsx", None, None)]
    first = scanned.where("path = 'landing/equipe_01/envio.xlsx' AND sheet_index = 1").orderBy("row_num").collect()
    assert [r.row_num for r in first] == [1, 2, 3, 4]
    assert first[1].cells == ["1001", "Linha 1001", "Empresas I", None, "150000", "-250.5"]
    notes = scanned.where("path = 'landing/equipe_01/envio.xlsx' AND sheet_name = 'Notas'").collect()
    assert [r.cells for r in notes] == [["Observações"]]

    verdicts = {r.path: r for r in validate_workbook_files(spark, files, f"{work}/files").collect()}
    assert set(verdicts) == paths
    ok = verdicts["landing/equipe_01/envio.xlsx"]
    assert (ok.accepted, ok.first_rule, ok.valid_count, ok.invalid_count) == (True, None, 15, 0)
    assert (verdicts["landing/equipe_02/envio.xlsx"].first_rule, verdicts["landing/equipe_02/envio.xlsx"].issue_count) == ("imbalance", 3)
    assert verdicts["landing/equipe_03/~$envio.xlsx"].first_rule == "unreadable_file"
    keyed = {(r.path, r.rule) for r in file_issues(spark, f"{work}/files").collect()}
    assert ("landing/equipe_02/envio.xlsx", "imbalance") in keyed and ("landing/equipe_03/~$envio.xlsx", "unreadable_file") in keyed


def test_uncached_formula_is_not_a_number(spark, work):
    headers = ["Cod", "Itens / Período", "Segmentos", "File_Paths", "Jan/25"]
    sheets = []
    for name in ("RESULTADO", "CONTABIL", "FICTICIO", "SALDO_MEDIO", "SALDO_PONTA"):
        value = ("f", "B2+C2", None) if name == "SALDO_MEDIO" else ("f", "1+1", 7 if name == "RESULTADO" else 0)
        amount = 7 if name == "CONTABIL" else value
        sheets.append((name, [headers, [1001, "x", "Select", "p", amount]]))
    files = _files(spark, [("l/a.xlsx", workbook_bytes(sheets))])
    v = validate_workbook_files(spark, files, f"{work}/files").collect()[0]
    assert (v.accepted, v.first_rule, v.invalid_count) == (False, "invalid_amount", 1)


def test_stream_judges_each_file_once(spark, work):
    listing = f"{work}/listing"
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    first = golden_workbook()
    _files(spark, [("l/a.xlsx", first)]).write.mode("append").parquet(listing)
    q = start_file_validation(spark, listing_stream(spark, listing), out, ckpt)
    q.awaitTermination()
    assert [(r.path, r.accepted) for r in file_verdicts(spark, out).collect()] == [("l/a.xlsx", True)]
    # a second arrival: one new file and the first one again, unchanged
    _files(spark, [("l/b.xlsx", golden_workbook((1, 2, 3))), ("l/a.xlsx", first)]).write.mode("append").parquet(listing)
    q = start_file_validation(spark, listing_stream(spark, listing), out, ckpt)
    q.awaitTermination()
    got = sorted((r.path, r.accepted, r.first_rule) for r in file_verdicts(spark, out).collect())
    assert got == [("l/a.xlsx", True, None), ("l/b.xlsx", False, "imbalance")]
    judged = spark.read.parquet(f"{out}/verdicts").groupBy("path").count().collect()
    assert {r.path: r["count"] for r in judged} == {"l/a.xlsx": 1, "l/b.xlsx": 1}


def test_no_verdicts_before_the_first_workbook(spark, work):
    listing = f"{work}/listing"
    spark.createDataFrame([("l/readme.txt", None, 1, b"x")], WORKBOOK_FILES).write.parquet(listing)
    assert file_verdicts(spark, f"{work}/out").collect() == []
    start_file_validation(spark, listing_stream(spark, listing), f"{work}/out", f"{work}/marks").awaitTermination()
    assert file_verdicts(spark, f"{work}/out").collect() == []


def test_landing_folder_stream(spark, work):
    import os

    from ledgerline.streaming.file_validation import landing_stream

    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    os.makedirs(f"{landing}/equipe_01")
    os.makedirs(f"{landing}/equipe_02")
    with open(f"{landing}/equipe_01/envio.xlsx", "wb") as f:
        f.write(golden_workbook())
    with open(f"{landing}/equipe_02/notas.txt", "wb") as f:
        f.write(b"texto")
    start_file_validation(spark, landing_stream(spark, landing), out, ckpt).awaitTermination()
    with open(f"{landing}/equipe_02/envio.xlsx", "wb") as f:
        f.write(golden_workbook((1, 2, 3)))
    start_file_validation(spark, landing_stream(spark, landing), out, ckpt).awaitTermination()
    got = sorted((r.path, r.accepted, r.first_rule) for r in file_verdicts(spark, out).collect())
    assert got == [("equipe_01/envio.xlsx", True, None), ("equipe_02/envio.xlsx", False, "imbalance")]
