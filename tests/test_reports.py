"""Reports over submissions, the ledger and users, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import KEY_HEADERS, BatchBuilder, golden_sheets
from ledgerline.functions.brazil import br_datetime
from ledgerline.operators import browse, checks, coverage, dimensions, layout, publish, reconcile, resends, rows, summary
from ledgerline.plans import folder_jobs
from ledgerline.sources.tables import LEDGER, LOGINS, TEAMS, USERS
from ledgerline.spec import REQUIRED_SHEETS, STAGE_PAGE_SIZE

SENT = dt.datetime(2025, 3, 1, 9)
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=lambda r: tuple((v is None, v) for v in r))


def ledger_row(team, version, value, sheet="RESULTADO", cod=1, day=JAN, at=SENT):
    return (cod, "Linha", "Select", "p", sheet, team, day, Decimal(value), version, at)


@pytest.fixture(scope="module")
def batch(spark):
    """A balanced workbook with a sheet of notes in it, an old-format file and a damaged one."""
    first = [["1001", "Linha", "Select", "p", "10", "0"], ["1002", "Outra", "MEI", None, "-2.5", None]]
    one_month = KEY_HEADERS + ["Jan/25"]
    sheets = [
        ("RESULTADO", [" Cod ", *KEY_HEADERS[1:], "Jan/25", "fev/2025"], first),
        ("Notas", ["x"], [["y"]]),
        ("CONTABIL", one_month, [r[:5] for r in first]),
        *[(name, one_month, []) for name in REQUIRED_SHEETS[2:]],
    ]
    builder = BatchBuilder().submission(1, 1, sheets, submitted_at=SENT)
    builder.submission(2, 1, [], file_name="envio.xls", submitted_at=SENT)
    builder.submission(3, 1, [], read_error="BadZipFile", submitted_at=SENT)
    return builder.batch(spark, ledger=[ledger_row("Equipe 1", 3, "7")])


def test_required_sheets_with_their_row_counts(batch):
    assert found(layout.select_sheets(batch)) == [
        (1, 1, "RESULTADO", 2), (1, 3, "CONTABIL", 2), (1, 4, "FICTICIO", 0), (1, 5, "SALDO_MEDIO", 0), (1, 6, "SALDO_PONTA", 0),
    ]


def test_headers_are_trimmed_and_placed(batch):
    headers = found(layout.promote_headers(batch).where("sheet_index = 1"), "position", "header")
    assert headers == list(enumerate([*KEY_HEADERS, "Jan/25", "fev/2025"]))


def test_month_spellings_with_their_dates(batch):
    assert found(layout.month_label_dates(batch)) == [("Jan/25", JAN, 5), ("fev/2025", FEB, 1)]


def test_files_that_cannot_be_read(batch):
    assert found(layout.unsupported_files(batch)) == [
        (2, "envio.xls", "unsupported_file", None), (3, "envio.xlsx", "unreadable_file", "BadZipFile"),
    ]


def test_rows_of_all_required_sheets(batch):
    assert found(rows.union_sheets(batch), "sheet_name", "row_num", "cells") == [
        ("CONTABIL", 2, ["1001", "Linha", "Select", "p", "10"]), ("CONTABIL", 3, ["1002", "Outra", "MEI", None, "-2.5"]),
        ("RESULTADO", 2, ["1001", "Linha", "Select", "p", "10", "0"]),
        ("RESULTADO", 3, ["1002", "Outra", "MEI", None, "-2.5", None]),
    ]


def test_month_cells_with_and_without_zeros(batch):
    cells = {tuple(r) for r in rows.unpivot_months(batch).select("sheet_name", "cod", "month_date", "value").collect()}
    assert cells == {
        ("CONTABIL", 1001, JAN, 10.0), ("CONTABIL", 1002, JAN, -2.5), ("RESULTADO", 1001, JAN, 10.0),
        ("RESULTADO", 1001, FEB, 0.0), ("RESULTADO", 1002, JAN, -2.5), ("RESULTADO", 1002, FEB, 0.0),
    }
    assert found(rows.drop_zero_cells(batch), "sheet_name", "cod", "value") == [
        ("CONTABIL", 1001, 10.0), ("CONTABIL", 1002, -2.5), ("RESULTADO", 1001, 10.0), ("RESULTADO", 1002, -2.5),
    ]


def test_numbers_that_cell_texts_stand_for(batch):
    assert found(rows.cell_numbers(batch)) == [
        ("-2.5", -2.5, None), ("0", 0.0, 0), ("10", 10.0, 10), ("1001", 1001.0, 1001), ("1002", 1002.0, 1002),
    ]


def test_published_rows_and_version(batch):
    assert found(publish.published_count(batch)) == [(1, 4, 4)]


def test_verdicts_by_team(batch):
    assert found(summary.batch_verdict_by_team(batch)) == [
        (1, "unreadable_file", 1, SENT), (1, "unsupported_file", 1, SENT), (1, None, 1, SENT),
    ]


def test_messages_and_the_largest_imbalances(spark):
    batch = BatchBuilder().submission(1, 0, golden_sheets()).submission(2, 0, golden_sheets(skip=("FICTICIO", "SALDO_PONTA"))).batch(spark)
    texts = dict(found(summary.issue_text(batch), "submission_id", "text"))
    assert "Found 3 imbalance(s):\n\nCod: 1001\nSegmentos: Empresas I\nMês: Jan/25\n" in texts[1]
    worst = reconcile.batch_worst_imbalances(batch, 4).select("rank", "submission_id", "cod", "diff").collect()
    assert [tuple(r) for r in worst] == [
        (1, 2, 1001, Decimal(50000)), (2, 2, 1002, Decimal(25000)), (3, 1, 1001, Decimal(5000)), (4, 1, 1002, Decimal(5000)),
    ]
    only_missing = BatchBuilder().submission(5, 0, golden_sheets((50000, 25000, 5000), skip=("SALDO_MEDIO", "SALDO_PONTA"))).batch(spark)
    (_, rule, text), = found(summary.issue_text(only_missing))
    assert rule == "missing_sheet" and text.endswith("required but were not found: SALDO_MEDIO, SALDO_PONTA")


def test_resends_are_told_from_changed_ones(spark):
    def sheets(rows_):
        return [(s, KEY_HEADERS + ["Jan/25", "Fev/25"], rows_ if s == "SALDO_MEDIO" else []) for s in REQUIRED_SHEETS]

    a, b = ["1", "x", "Select", "p", "5", None], ["2", "y", "MEI", "q", "0", "7"]
    builder = BatchBuilder().submission(1, 0, sheets([a, b])).submission(2, 0, sheets([b, a]))  # other row order
    builder.submission(3, 1, sheets([a, b])).submission(4, 0, sheets([a, b, b]))  # other team, one more row
    builder.submission(5, 0, sheets([a, ["2", "Y", *b[2:]]])).submission(6, 0, sheets([["01", *a[1:]], b]))  # other label, same code
    assert found(resends.unchanged_resends(builder.batch(spark))) == [(2, 0, 1, 2, 2), (6, 0, 1, 3, 2)]


LATER = SENT + dt.timedelta(days=1)


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame([
        ledger_row("A", 1, "1"), ledger_row("A", 1, "2"), ledger_row("A", 2, "-1234.5", cod=2, at=LATER),
        ledger_row("A", 2, "4", sheet="CONTABIL", at=LATER), ledger_row("A", 2, "4", sheet="CONTABIL", at=LATER),
        ledger_row("B", 1, "8", day=FEB), ledger_row("Old name", 9, "100"),
    ], LEDGER)


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "B", None), (4, "C", None)], TEAMS)


def test_ledger_filters(ledger):
    assert found(browse.filter_ledger(ledger, "A"), "value") == found(ledger.where("team_name = 'A'"), "value")
    assert found(browse.filter_ledger(ledger, "A", 1), "value") == [(Decimal(1),), (Decimal(2),)]


def test_versions_and_counts(ledger, teams):
    assert found(browse.version_history(ledger), "team_name", "version", "last_updated") == [
        ("A", 1, SENT), ("A", 2, LATER), ("B", 1, SENT), ("Old name", 9, SENT),
    ]
    assert found(browse.ledger_count(ledger.where("team_name = 'A'"), 2)) == [("A", 1, 2, 1), ("A", 2, 3, 2), ("A", None, 5, 3)]
    assert found(browse.team_version_catalog(teams, ledger)) == [
        (1, "A", 2, 2, LATER), (2, "B", 1, 1, SENT), (3, "B", 1, 1, SENT), (4, "C", 0, None, None),
    ]
    assert found(browse.list_teams(teams), "id", "name") == [(1, "A"), (2, "B"), (3, "B"), (4, "C")]


def test_pages_meet_without_overlap(ledger):
    pages = [found(browse.ledger_page(ledger, "A", 2, 1, offset), "position", "sheet_name", "cod") for offset in range(4)]
    assert pages == [[(1, "CONTABIL", 1)], [(2, "CONTABIL", 1)], [(3, "RESULTADO", 2)], []]


@pytest.mark.parametrize(("team", "sorted_rows"), [(None, 3), ("A", 0)])
def test_pages_of_any_filter_follow_one_order(ledger, monkeypatch, team, sorted_rows):
    monkeypatch.setattr(browse, "SORTED_ROWS", sorted_rows)
    rows = ledger.unionAll(ledger).unionAll(ledger.withColumn("updated_at", F.lit(None).cast("timestamp")))
    whole = browse.filter_ledger(rows, team).orderBy(*browse.page_order()).collect()
    pages = [browse.ledger_page(rows, team, limit=7, offset=at).collect() for at in range(0, len(whole) + 7, 7)]
    assert [r["position"] for page in pages for r in page] == list(range(1, len(whole) + 1))
    assert [tuple(r)[1:] for page in pages for r in page] == [tuple(r) for r in whole]


def test_labels_show_the_stored_time_in_every_session_zone(spark):
    # New York skips 02:30 on the first of these days and has 01:30 twice on the second.
    stored = ["2025-03-09 02:30:00", "2025-11-02 01:30:00", "2025-11-02 06:30:00", "1969-12-31 23:59:59"]
    times = spark.createDataFrame([(t,) for t in stored], "t string").select(F.to_timestamp(F.concat("t", F.lit("Z"))).alias("t")).cache()
    expected = ["09/03/2025, 02:30:00", "02/11/2025, 01:30:00", "02/11/2025, 06:30:00", "31/12/1969, 23:59:59"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", session)
            assert [r[0] for r in times.select(br_datetime(F.col("t"))).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_display_of_a_page(ledger):
    last = browse.browse_page(ledger, "A", None, 1, 2).first()
    assert tuple(last)[1:7] == (2, "Linha", "Select", "p", "RESULTADO", "01/01/2025")
    assert last["Valor"].startswith("-1.234,5") and last["Versão"] == 2


def test_consolidated_statement_counts_current_names_once(ledger, teams):
    assert found(browse.consolidated_figures(teams, ledger)) == [
        (1, "Select", JAN, 1, Decimal(0), Decimal(8), Decimal(0), Decimal(0), Decimal(0)),
        (1, "Select", FEB, 1, Decimal(8), Decimal(0), Decimal(0), Decimal(0), Decimal(0)),
        (2, "Select", JAN, 1, Decimal("-1234.5"), Decimal(0), Decimal(0), Decimal(0), Decimal(0)),
    ]


def test_ledger_table_read_from_a_folder(spark, work, ledger):
    assert folder_jobs.ledger_scan(spark, work).count() == 0
    ledger.write.parquet(f"{work}/ledger.parquet")
    assert found(folder_jobs.ledger_scan(spark, work)) == found(folder_jobs.table_scan(spark, work)) == found(ledger)


def test_users_by_team_and_sign_in(spark):
    users = spark.createDataFrame([("ana", "ana@x.com", "Ana", 1, "user", SENT), ("bia", "bia@x.com", "Bia", 2, "admin", SENT)], USERS)
    logins = spark.createDataFrame([(1, " ANA ", SENT), (2, "caio", SENT)], LOGINS)
    assert found(dimensions.users_by_team(users, 2)) == [("bia", "bia@x.com", "Bia", "admin")]
    assert found(dimensions.lookup_users(logins, users)) == [
        (1, "ana", True, "Ana", "ana@x.com", 1, "user"), (2, "caio", False, None, None, None, None),
    ]
    records = users.select("id")
    assert found(dimensions.clean_user_ids(records, logins)) == [(" ANA ", "ana"), ("ana", "ana"), ("bia", "bia"), ("caio", "caio")]


def test_staged_rows_fall_into_pages(spark, work):
    row = ["1", "x", "Select", "p", "0"]
    sheets = [(s, KEY_HEADERS + ["Jan/25"], [row] * (STAGE_PAGE_SIZE + 1) if s == "RESULTADO" else [row]) for s in REQUIRED_SHEETS]
    batch = BatchBuilder().submission(1, 0, sheets).batch(spark)
    for name in ("submissions", "workbook_sheets", "sheet_rows", "teams", "ledger"):
        getattr(batch, name).write.parquet(f"{work}/{name}.parquet")
    pages = found(folder_jobs.stage_page(spark, work), "sheet_index", "row_num", "page")
    assert [p for _, _, p in sorted(pages)] == [1] * STAGE_PAGE_SIZE + [2] * 5


def test_missing_reports_follow_the_latest_versions(ledger, teams):
    five = list(REQUIRED_SHEETS)
    rows = found(coverage.missing_reports(teams, ledger))
    held = {(r["team_name"], r["dat_ref"], r["sheet_name"]) for r in browse.latest_snapshot(ledger).collect()}
    expected = [
        (i, name, day, version, [s for s in five if (name, day, s) not in held])
        for i, name, version in ((1, "A", 2), (2, "B", 1), (3, "B", 1), (4, "C", None)) for day in (JAN, FEB)
    ]
    assert rows == sorted((r for r in expected if r[4]), key=str) and (4, "C", JAN, None, five) in rows


def test_totals_as_they_stood_each_month(spark):
    at = lambda month, day=5: dt.datetime(2025, month, day)
    rows = [
        ledger_row("A", 1, "1", at=at(1)), ledger_row("A", 1, "1", at=None), ledger_row("A", 3, "10", at=at(4, 1)),
        # A lower version published later never counts; nor does one without a publish time.
        ledger_row("A", 2, "100", at=at(5)), ledger_row("A", 4, "1000", at=None), ledger_row("B", 1, "5", at=at(2)),
        ledger_row("Gone", 1, "7", at=at(1)),
    ]
    teams = spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "B", None)], TEAMS)
    table = found(coverage.forecast_history(teams, spark.createDataFrame(rows, LEDGER)), "as_of", "total", "team_count")
    assert table == [
        (dt.date(2025, 2, 1), Decimal(2), 1), (dt.date(2025, 3, 1), Decimal(7), 2), (dt.date(2025, 4, 1), Decimal(7), 2),
        (dt.date(2025, 5, 1), Decimal(15), 2), (dt.date(2025, 6, 1), Decimal(15), 2),
    ]


def test_values_the_ledger_cannot_store(spark):
    headers = KEY_HEADERS + ["Jan/25", "Fev/25"]
    rows = [
        ["40000", "x", "Select", "p", "1", "1e28"], ["-32768", "x", "Select", "p", "-1e28", "9999999999999999999999999999"],
        ["32767", "x", "Select", "p", "0", "9e27"], ["-32769", "x", "Select", "p", "n/d", "1"],
    ]
    sheets = [("RESULTADO", headers, rows), ("CONTABIL", headers, rows[2:3])]
    builder = BatchBuilder().submission(1, 77, sheets).submission(2, 1, [("RESULTADO", headers, rows[2:3])])
    assert found(checks.check_constraints(builder.batch(spark))) == sorted([
        (1, "unknown_team", None, None, None), (1, "cod_range", 1, 2, None), (1, "cod_range", 1, 5, None),
        (1, "value_range", 1, 2, 5), (1, "value_range", 1, 3, 4), (1, "value_range", 1, 3, 5),
    ], key=lambda r: tuple((v is None, v) for v in r))
