"""The five-sheet example workbook, as given and corrected, through validation and publication."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import BatchBuilder, golden_sheets
from ledgerline.operators import checks, reconcile
from ledgerline.operators.browse import filter_sheet, latest_snapshot, ledger_page

NBSP = "\u00a0"
PUBLISHED = dt.datetime(2025, 4, 1, 12, 0, 0)


def test_as_given_is_rejected_with_three_imbalances(spark):
    batch = BatchBuilder().submission(1, 0, golden_sheets()).batch(spark)
    worst = reconcile.worst_imbalances(batch).orderBy("rank").collect()
    assert [(r.cod, r.month, r.diff) for r in worst] == [
        (1001, "Jan/25", Decimal("5000.0000000000")),
        (1002, "Jan/25", Decimal("5000.0000000000")),
        (1003, "Jan/25", Decimal("1000.0000000000")),
    ]
    verdict = checks.submission_verdict(batch).collect()[0]
    assert (verdict.accepted, verdict.first_rule, verdict.severity) == (False, "imbalance", "critical")
    report = reconcile.imbalance_report(batch).collect()[0]
    assert report.imbalance_count == 3 and report.shown == 3
    assert report.report.startswith("Found 3 imbalance(s):\n\nCod: 1001\nSegmentos: Empresas I\nMês: Jan/25\n")
    assert f"Diferença = R${NBSP}5.000,00" in report.report
    assert not report.report.endswith("\n")
