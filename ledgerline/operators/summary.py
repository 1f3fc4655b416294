"""Per-submission messages and per-team batch summaries built on the verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.messages import amount_text, balance_text, missing_text
from ledgerline.operators.checks import check_required_sheets, issues, submission_verdict
from ledgerline.operators.reconcile import imbalance_report
from ledgerline.sources.tables import Batch


def first_issues(batch: Batch) -> DataFrame:
    """The first issue of each rejected submission, with its sheet, row, label and text."""
    return issues(batch).groupBy("submission_id").agg(
        F.min(F.struct("ord", "rule", "sheet_name", "row_num", "position", "label", "actual")).alias("first")
    ).select("submission_id", "first.*")


def issue_text(batch: Batch) -> DataFrame:
    """Message for submissions rejected for a bad amount, an imbalance or missing sheets."""
    verdict = submission_verdict(batch).where(F.col("first_rule").isin("invalid_amount", "imbalance", "missing_sheet"))
    first = first_issues(batch).select(
        "submission_id", F.col("sheet_name").alias("f_sheet"), F.col("row_num").alias("f_row"),
        F.col("label").alias("f_label"), F.col("actual").alias("f_actual"),
    )
    missing = check_required_sheets(batch).groupBy("submission_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sheet_order", "sheet_name"))), lambda s: s["sheet_name"]).alias("missing")
    )
    reports = imbalance_report(batch).select("submission_id", "report")
    joined = (
        verdict.select("submission_id", "first_rule")
        .join(first, "submission_id", "left")
        .join(missing, "submission_id", "left")
        .join(reports, "submission_id", "left")
    )
    rule = F.col("first_rule")
    text = (
        F.when(rule == "invalid_amount", amount_text(F.col("f_sheet"), F.col("f_row"), F.col("f_actual"), F.col("f_label")))
        .when(rule == "imbalance", balance_text(F.col("report")))
        .otherwise(missing_text(F.col("missing")))
    )
    return joined.select("submission_id", "first_rule", text.alias("text"))


def batch_verdict_by_team(batch: Batch) -> DataFrame:
    """Per chosen team and outcome (null for accepted): submissions and the latest submission time."""
    subs = batch.submissions.select("submission_id", "team_id", "submitted_at")
    return (
        subs.join(submission_verdict(batch).select("submission_id", "first_rule"), "submission_id", "inner")
        .groupBy("team_id", "first_rule")
        .agg(F.count(F.lit(1)).alias("submissions"), F.max("submitted_at").alias("last_submitted_at"))
    )
