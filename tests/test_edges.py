"""Edge cases of coercion, months, balance, precedence, versions, dimensions and formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import CORRECTED, KEY_HEADERS, BatchBuilder, golden_sheets
from ledgerline.functions.brazil import brl, brl_number, version_label
from ledgerline.operators import checks, layout, publish, reconcile, rows
from ledgerline.operators.dimensions import check_users, upsert_teams, upsert_users
from ledgerline.sources.tables import TEAM_CHANGES, TEAMS, USER_RECORDS

NBSP = "\u00a0"


def _sheet(name, months, rows_):
    return (name, KEY_HEADERS + months, rows_)


def _five(months, rows_by_sheet):
    names = ["RESULTADO", "CONTABIL", "FICTICIO", "SALDO_MEDIO", "SALDO_PONTA"]
    return [_sheet(n, months, rows_by_sheet.get(n, [])) for n in names]


def test_month_headers_and_years(spark):
    headers = ["Fev/25", "Fev / 2025", "fev/25", "Feb/25", "Abc/25", "Janeiro/25", "Jan-25", "Jan/025", "45658",
               "Total", " Jan/68 ", "Jan/69", "Dez/99", "JAN/25"]
    b = BatchBuilder().submission(1, 0, [("RESULTADO", KEY_HEADERS + headers, [])]).batch(spark)
    got = {r.label: r.month_date for r in layout.discover_months(b).collect()}
    feb = dt.date(2025, 2, 1)
    assert got == {
        "Fev/25": feb, "Fev / 2025": feb, "fev/25": feb, "Feb/25": feb, "Abc/25": None,
        "Jan/68": dt.date(2068, 1, 1), "Jan/69": dt.date(1969, 1, 1), "Dez/99": dt.date(1999, 12, 1),
        "JAN/25": dt.date(2025, 1, 1),
    }
    kinds = {(r.kind, r.label) for r in checks.check_month_columns(b).collect()}
    assert ("unknown_month", "Abc/25") in kinds
    assert ("repeated_month", "fev/25") in kinds
    assert ("repeated_month", "Fev / 2025") not in kinds


def test_codes_and_amounts_coerce_like_the_spec(spark):
    months = ["Jan/25"]
    amounts = [None, "", " ", " 12 ", "1e3", ".5", "1,5", "1d", "NaN", "Infinity", "1e999", "0x10"]
    codes = ["1001.0", "", None, "1.5", "abc", " 1001", "1,001", "1e3", "-0"]
    resultado = [(i + 2, [c, "x", "Select", "p", "0"]) for i, c in enumerate(codes)]
    resultado += [(100 + i, ["1001", "x", "Select", "p", a]) for i, a in enumerate(amounts)]
    b = BatchBuilder().submission(1, 0, _five(months, {"RESULTADO": resultado})).batch(spark)
    keys = {r.row_num: r.cod for r in rows.project_keys(b).collect()}
    assert [keys[i + 2] for i in range(len(codes))] == [1001, 0, None, None, None, 1001, None, 1000, 0]
    values = {r.row_num: r.value for r in rows.coerce_amounts(b).collect()}
    assert [values[100 + i] for i in range(6)] == [0.0, 0.0, 0.0, 12.0, 1000.0, 0.5]
    assert all(values[100 + i] is None for i in range(6, len(amounts)))
    bad_keys = {(r.row_num, r.field, r.actual) for r in checks.check_keys(b).collect()}
    assert bad_keys == {(4, "Cod", None), (5, "Cod", "1.5"), (6, "Cod", "abc"), (8, "Cod", "1,001")}
    bad_amounts = sorted(r.actual for r in checks.check_amounts(b).collect())
    assert bad_amounts == sorted(amounts[6:])


def test_missing_key_columns(spark):
    headers = ["Cod", "Itens / Período", "Jan/25"]
    b = BatchBuilder().submission(1, 0, [("RESULTADO", headers, [["1001", "x", "5"], ["1002", None, "6"]])]).batch(spark)
    got = rows.project_keys(b).orderBy("row_num").collect()
    assert [(r.itens_periodo, r.file_paths, r.segmentos, r.segment_ok) for r in got] == [
        ("x", "", "", False), ("", "", "", False)
    ]
    issues = checks.check_keys(b).collect()
    assert {(r.row_num, r.field, r.position, r.actual) for r in issues} == {(2, "Segmentos", None, None), (3, "Segmentos", None, None)}


def test_row_numbers_of_key_and_amount_issues(spark):
    months = ["Jan/25"]
    res = [(r, ["1001", "x", "Select", "p", "1"]) for r in range(2, 15)] + [(15, ["1001", "x", "InvalidSegment", "p", "1"])]
    con = [(r, ["1001", "x", "Select", "p", "1"]) for r in range(2, 42)] + [(42, ["1001", "x", "Select", "p", "ABC"])]
    b = BatchBuilder().submission(1, 0, _five(months, {"RESULTADO": res, "CONTABIL": con})).batch(spark)
    assert [(r.sheet_name, r.row_num) for r in checks.check_keys(b).collect()] == [("RESULTADO", 15)]
    assert [(r.sheet_name, r.row_num, r.label) for r in checks.check_amounts(b).collect()] == [("CONTABIL", 42, "Jan/25")]
    v = checks.submission_verdict(b).collect()[0]
    assert v.first_rule == "invalid_key"


def test_tolerance_and_one_sided_accounts(spark):
    months = ["Jan/25"]
    sheets = _five(months, {
        "RESULTADO": [["1", "x", "Select", "p", "100.01"], ["2", "x", "Select", "p", "100.011"]],
        "CONTABIL": [["1", "x", "Select", "p", "100"], ["2", "x", "Select", "p", "100"], ["3", "x", "MEI", "p", "8"]],
        "SALDO_MEDIO": [["4", "x", "MEI", "p", "99"]],
    })
    b = BatchBuilder().submission(1, 0, sheets).batch(spark)
    got = {r.cod: str(r.diff) for r in reconcile.reconcile_balance(b).collect()}
    assert got == {2: "0.0110000000", 3: "-8.0000000000"}


def test_labels_balance_by_spelling_and_repeats_are_month_issues(spark):
    sheets = [
        _sheet("RESULTADO", ["Jan/25"], [["1", "x", "Select", "p", "10"]]),
        _sheet("CONTABIL", ["Jan/2025"], [["1", "x", "Select", "p", "10"]]),
        _sheet("FICTICIO", ["Jan/25", "jan/25"], [["1", "x", "Select", "p", "0", "0"]]),
        _sheet("SALDO_MEDIO", [], []),
        _sheet("SALDO_PONTA", [], []),
    ]
    b = BatchBuilder().submission(1, 0, sheets).batch(spark)
    assert {(r.month, str(r.diff)) for r in reconcile.reconcile_balance(b).collect()} == {
        ("Jan/25", "10.0000000000"), ("Jan/2025", "-10.0000000000")
    }
    assert [(r.kind, r.position) for r in checks.check_month_columns(b).collect()] == [("repeated_month", 5)]


def test_report_shows_ten_of_twelve(spark):
    res = [[str(1000 + i), "x", "Select", "p", str(100 + i)] for i in range(12)]
    b = BatchBuilder().submission(1, 0, _five(["Jan/25"], {"RESULTADO": res})).batch(spark)
    assert reconcile.reconcile_balance(b).count() == 12
    r = reconcile.imbalance_report(b).collect()[0]
    assert (r.imbalance_count, r.shown) == (12, 10)
    assert r.report.startswith("Found 12 imbalance(s):") and r.report.count("Cod: ") == 10
    assert "Cod: 1011" in r.report and "Cod: 1000" not in r.report


def test_precedence_and_whole_submission_verdicts(spark):
    bb = BatchBuilder()
    bb.submission(1, 0, golden_sheets(CORRECTED, skip=("FICTICIO",)))
    bb.submission(2, 0, golden_sheets(CORRECTED, skip=("SALDO_PONTA",)))
    empty_ponta = [s if s[0] != "SALDO_PONTA" else (s[0], s[1], []) for s in golden_sheets(CORRECTED)]
    bb.submission(3, 0, empty_ponta)
    bb.submission(4, 0, [], read_error="BadZipFile: File is not a zip file")
    bb.submission(5, 0, golden_sheets(CORRECTED), file_name="envio.XLSX")
    bb.submission(6, 0, _five([], {"RESULTADO": [["1", "x", "Select", "p"]]}))
    zeros = [(s[0], s[1], [r[:4] + ["0", None] for r in s[2]]) for s in golden_sheets(CORRECTED)]
    bb.submission(7, 0, zeros)
    bb.submission(8, 999, golden_sheets(CORRECTED))
    big = [(s[0], s[1], [r if r[0] != "1003" else r[:4] + ["1e28", None] for r in s[2]]) for s in golden_sheets(CORRECTED)]
    bb.submission(9, 0, big)
    wide_cod = [(s[0], s[1], [r if r[0] != "1003" else ["40000"] + r[1:] for r in s[2]]) for s in golden_sheets(CORRECTED)]
    bb.submission(10, 0, wide_cod)
    b = bb.batch(spark)
    got = {r.submission_id: (r.accepted, r.first_rule) for r in checks.submission_verdict(b).collect()}
    assert got == {
        1: (False, "imbalance"), 2: (False, "missing_sheet"), 3: (True, None), 4: (False, "unreadable_file"),
        5: (False, "unsupported_file"), 6: (False, "no_months"), 7: (True, None), 8: (False, "unknown_team"),
        9: (False, "value_range"), 10: (False, "cod_range"),
    }
    assert {r.submission_id for r in publish.next_version(b).collect()} == {3}
    counts = {r.submission_id: (r.valid_count, r.invalid_count) for r in checks.ingest_counts(b).collect()}
    assert counts[3] == (12, 0) and 4 not in counts and 5 not in counts


def test_bad_cells_in_one_row_count_the_row_once(spark):
    sheets = golden_sheets(CORRECTED)
    name, headers, rs = sheets[0]
    sheets[0] = (name, headers, [rs[0][:4] + ["abc", "1,5"]] + rs[1:])
    b = BatchBuilder().submission(1, 0, sheets).batch(spark)
    assert [(r.valid_count, r.invalid_count) for r in checks.ingest_counts(b).collect()] == [(14, 1)]
    assert checks.submission_verdict(b).collect()[0].accepted is False


def test_team_and_user_upserts(spark):
    teams = spark.createDataFrame([(1, "Tesouraria", None), (2, "Mesa", None)], TEAMS)
    at = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame(
        [(10, 1, "Tesouraria Nova", at), (20, 1, "  Tesouraria Final ", at - dt.timedelta(days=9)),
         (20, 1, "  Tesouraria Final ", at - dt.timedelta(days=9)), (30, 2, "   ", at), (40, 100, "Nova", at)],
        TEAM_CHANGES,
    )
    merged, rejected = upsert_teams(teams, changes)
    assert {(r.id, r.name) for r in merged.collect()} == {(1, "  Tesouraria Final "), (2, "Mesa"), (100, "Nova")}
    assert [r.change_id for r in rejected.collect()] == [30]
    # made-up user records for the test
    records = spark.createDataFrame(
        [(1, " A1 ", "a1@example.com", "Ana", 1, None, at), (2, "abcdefghij", "x@example.com", "Bo", 1, "user", at),
         (3, "b2", "b2@example.com", "Bia", 7, "user", at), (4, "a1", " a1@example.org ", " Ana Maria ", 2, "", at),
         (5, "c3", "c3example.com", "C", 1, "admin", at)],
        USER_RECORDS,
    )
    fails = {(r.record_id, r.rule) for r in check_users(records, teams).collect()}
    assert fails == {(2, "id"), (3, "team"), (5, "email"), (5, "name")}
    users, quarantine = upsert_users(records, teams)
    assert [tuple(r) for r in users.collect()] == [("a1", "a1@example.org", "Ana Maria", 2, "user")]
    assert {r.record_id for r in quarantine.collect()} == {2, 3, 5}


def test_brazilian_formats(spark):
    df = spark.createDataFrame([(0.125,), (-1234.5,), (-0.001,), (5000.0,)], "x double")
    got = [(r.n, r.c) for r in df.select(brl_number(F.col("x")).alias("n"), brl(F.col("x")).alias("c")).collect()]
    assert got == [
        ("0,13", f"R${NBSP}0,13"), ("1.234,50", f"-R${NBSP}1.234,50"), ("0,00", f"R${NBSP}0,00"),
        ("5.000,00", f"R${NBSP}5.000,00"),
    ]
    ts = spark.createDataFrame([(2, dt.datetime(2025, 2, 1, 13, 4, 5)), (3, None)], "v smallint, t timestamp")
    labels = [r.l for r in ts.select(version_label(F.col("v"), F.col("t")).alias("l")).collect()]
    assert labels == ["Version 2 - 01/02/2025, 13:04:05", "Version 3"]


def test_version_changes_and_month_totals(spark):
    from decimal import Decimal

    from ledgerline.operators.browse import latest_month_totals, version_changes
    from ledgerline.sources.tables import LEDGER

    jan, at = dt.date(2025, 1, 1), dt.datetime(2025, 2, 1)

    def row(team, version, cod, value):
        return (cod, "x", "Select", "", "RESULTADO", team, jan, Decimal(value), version, at)

    ledger = spark.createDataFrame(
        [row("A", 1, 1, 1), row("A", 1, 2, 2), row("A", 1, 5, 5), row("A", 3, 1, 1), row("A", 3, 2, 3),
         row("A", 3, 4, 4), row("A", 3, 4, 1), row("B", 1, 1, 9)],
        LEDGER,
    )
    got = sorted((r.team_name, r.cod, r.previous_version, r.latest_version, r.change) for r in version_changes(ledger).collect())
    assert got == [("A", 2, 1, 3, "changed"), ("A", 4, 1, 3, "added"), ("A", 5, 1, 3, "removed")]
    totals = {(r.team_name, r.version): (r.total, r.row_count) for r in latest_month_totals(ledger).collect()}
    assert totals == {("A", 3): (Decimal("9.0000000000"), 4), ("B", 1): (Decimal("9.0000000000"), 1)}
