"""Repaired submissions and team workbooks, against rows worked out by hand. All figures are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import CORRECTED, BatchBuilder, golden_sheets
from ledgerline.plans import repair, team_workbooks
from ledgerline.sources.stores import StageStore
from ledgerline.sources.tables import LEDGER, TEAMS
from ledgerline.spec import SEGMENTS


@pytest.mark.parametrize(("text", "number"), [
    ("1,5", "1.5"), ("-R$ 1.234,50", "-1234.50"), (" R$ 10 ", "10"), ("1.234.567", "1234567"), ("R$12", "12"), ("0,10", "0.10"),
    ("1.23,4", None), ("12.34.567", None), ("R$", None), ("- 5,0", None), ("1,5,0", None), ("n/d", None), ("R$ -5,0", None), (",5", None), ("", None),
])
def test_brazilian_amounts(spark, text, number):
    assert spark.range(1).select(repair.plain_amount(F.lit(text))).first()[0] == number


def test_segments_in_another_case_or_spacing(spark):
    texts = spark.createDataFrame([(" empresas  i ",), ("SELECT  HIGH",), ("Empresas",), (None,)], "t string")
    assert [r[0] for r in texts.select(repair.known_segment(F.col("t"), SEGMENTS)).collect()] == ["Empresas I", "Select High", None, None]


def misspelt(changes):
    """The balanced workbook with some cells of its first sheet written otherwise."""
    sheets = golden_sheets(CORRECTED)
    name, headers, rows = sheets[0]
    rows = [list(r) for r in rows]
    for row, column, text in changes:
        rows[row][column] = text
    return [(name, headers, rows), *sheets[1:]]


def test_repaired_submissions_are_judged_again(spark, work):
    name, headers, rows = golden_sheets(CORRECTED)[0]
    segment, month = headers.index("Segmentos"), next(i for i, h in enumerate(headers) if "/" in h and i > 3)
    amount = Decimal(rows[0][month])
    written = f"R$ {amount:,.2f}".translate(str.maketrans(",.", ".,"))
    builder = BatchBuilder().submission(1, 0, golden_sheets(CORRECTED))
    builder.submission(2, 0, misspelt([(0, month, written), (0, segment, f" {rows[0][segment].upper()} ")]))
    builder.submission(3, 0, misspelt([(0, month, written), (1, month, "n/d")]))
    builder.submission(4, 0, misspelt([(0, month, "R$ 1,00")]))
    batch, stage = builder.batch(spark), StageStore(spark, f"{work}/staged")
    before = batch.sheet_rows.collect()
    found = sorted(tuple(r) for r in repair.repair_submissions(batch, f"{work}/run", stage).collect())
    assert found == [(2, 2, 0, True, None, 0), (3, 1, 1, False, "invalid_amount", 1), (4, 1, 0, False, "imbalance", 1)]
    assert {r.submission_id for r in stage.read().collect()} == {2} and batch.sheet_rows.collect() == before
    corrected = spark.read.parquet(f"{work}/run/corrections").where("submission_id = 2 AND field <> 'Segmentos'").first()
    assert (corrected.sheet_name, corrected.position, corrected.actual, Decimal(corrected.repaired)) == (name, month, written, amount)


def test_workbooks_bring_back_the_latest_version(spark, work):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    odd = " <a>&\"\n\r\t_x0041_   \U0001f600\x01"
    rows = [
        (1, odd, "Select", "", "RESULTADO", "A", jan, Decimal("0.1"), 2, None), (1, odd, "Select", "", "RESULTADO", "A", jan, Decimal("0.2"), 2, None),
        (-5, "x", "MEI", "p", "SALDO_PONTA", "A", feb, Decimal("1234567890123456789.0123456789"), 2, None),
        (1, "old", "Select", "", "CONTABIL", "A", dt.date(2024, 1, 1), Decimal(1), 1, None), (1, "x", "MEI", "p", "CONTABIL", "Gone", jan, Decimal(1), 1, None),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    teams = spark.createDataFrame([(0, "A", None), (12, "A", None), (3, "New", None)], TEAMS)
    for _ in range(2):
        written = team_workbooks.write_team_workbooks(teams, ledger, f"{work}/envios").collect()
        assert sorted((r.team_id, r.path.split("/")[-2]) for r in written) == [(0, "equipe_00"), (12, "equipe_12")]
    found = sorted(tuple(r) for r in team_workbooks.read_team_workbooks(spark, f"{work}/envios").collect())
    big = Decimal("1234567890123456789.0123456789")
    assert found == [
        row for team in (0, 12) for row in (
            (team, "RESULTADO", 1, odd, "Select", "", {"Jan/2025": Decimal("0.3"), "Fev/2025": Decimal(0)}),
            (team, "SALDO_PONTA", -5, "x", "MEI", "p", {"Jan/2025": Decimal(0), "Fev/2025": big}),
        )
    ]
