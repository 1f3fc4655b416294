"""Amounts near the ledger's limits, long fractions, other time zones and odd arrivals of files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import KEY_HEADERS, BatchBuilder
from ledgerline.functions.brazil import version_label
from ledgerline.operators import checks, reconcile, rows
from ledgerline.sources.tables import WORKBOOK_FILES
from ledgerline.streaming.file_validation import file_verdicts, listing_stream, start_file_validation
from test_workbooks import golden_workbook

HUGE = "9000000000000000000000000000"


def _batch(spark, **amounts):
    sheets = ["RESULTADO", "CONTABIL", "FICTICIO", "SALDO_MEDIO", "SALDO_PONTA"]
    return BatchBuilder().submission(
        1, 0, [(s, KEY_HEADERS + ["Jan/25"], [["1", "x", "Select", "p", a] for a in amounts.get(s, ["0"])]) for s in sheets]
    ).batch(spark)


def test_sums_beyond_the_ledger_decimal_do_not_pass_as_balanced(spark):
    verdict = checks.submission_verdict(_batch(spark, RESULTADO=[HUGE, HUGE])).first()
    assert not verdict["accepted"]


def test_huge_amounts_that_balance_are_found_balanced(spark):
    assert reconcile.reconcile_balance(_batch(spark, RESULTADO=[HUGE, HUGE], CONTABIL=[HUGE, HUGE])).count() == 0


def test_the_last_decimal_counts_beside_large_amounts(spark):
    amounts = ["1000000000000000.0000000001", "-3.5", "0.0000000002"]
    row = reconcile.pivot_sheets(_batch(spark, RESULTADO=amounts, CONTABIL=["0.0000000001"])).first()
    assert str(row["resultado"]) == "999999999999996.5000000003" and str(row["diff"]) == "999999999999996.5000000002"


def test_codes_are_integral_at_any_length(spark):
    codes = {
        "123456789.0000000000000000001": None, "1234.0000000000000000000001": None, "123456789.000": 123456789,
        "1200e-2": 12, "1250e-2": None, "1.25e2": 125, "1.255e2": None, "1.50e1": 15, "0.0": 0, "1e-20": None,
    }
    cells = [[c, "x", "Select", "p", "0"] for c in codes]
    batch = BatchBuilder().submission(1, 0, [("RESULTADO", KEY_HEADERS + ["Jan/25"], cells)]).batch(spark)
    found = {r["row_num"]: r["cod"] for r in rows.project_keys(batch).collect()}
    assert [found[i + 2] for i in range(len(codes))] == list(codes.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_version_labels_do_not_shift(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    stored = spark.range(1).select(F.timestamp_micros(F.lit(1738415045000000)).alias("at"))
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert stored.select(version_label(F.lit(2), F.col("at"))).first()[0] == "Version 2 - 01/02/2025, 13:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_starts_without_workbooks_and_takes_the_latest_version(spark, work):
    listing, out, marks = f"{work}/listing", f"{work}/out", f"{work}/marks"

    def arrive(*files):
        made = [(path, dt.datetime(2025, 1, day), len(content), content) for path, day, content in files]
        spark.createDataFrame(made, WORKBOOK_FILES).coalesce(1).write.mode("append").parquet(listing)
        start_file_validation(spark, listing_stream(spark, listing), out, marks).awaitTermination()

    arrive(("notes.txt", 1, b"text"))
    arrive(("a.xlsx", 3, golden_workbook((1, 2, 3))), ("a.xlsx", 2, golden_workbook()))
    arrive(("notes.txt", 4, b"text"))
    assert [(r["path"], r["accepted"]) for r in file_verdicts(spark, out).collect()] == [("a.xlsx", False)]
