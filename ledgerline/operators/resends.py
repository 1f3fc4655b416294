"""Submissions that send a team's earlier figures again unchanged.

Two submissions hold the same figures when their ledger rows are the same bag.
A bag's fingerprint is its size and the sums of two independent 64-bit hashes
of its rows, which add up in any order and partially on the map side, so no
workbook's rows are gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.publish import publishable_cells
from ledgerline.operators.ranking import row_number_within
from ledgerline.sources.tables import Batch

ROW = ("cod", "itens_periodo", "segmentos", "file_paths", "sheet_name", "month_date", "amount")


def unchanged_resends(batch: Batch) -> DataFrame:
    """Each submission whose figures equal an earlier one of its team, the earliest such one, and which copy it is."""
    one, two = F.xxhash64(*ROW), F.xxhash64(F.lit("second"), *ROW)
    bags = publishable_cells(batch).groupBy("submission_id").agg(
        F.count("*").alias("row_count"),
        F.sum(one.cast("decimal(20,0)")).alias("first_sum"), F.sum(two.cast("decimal(20,0)")).alias("second_sum"),
    )
    bag = ["team_id", "row_count", "first_sum", "second_sum"]
    sent = batch.submissions.select("submission_id", "team_id").join(bags, "submission_id", "inner")
    copies = row_number_within(sent, bag, ["submission_id"], "copy_number")
    first = copies.where("copy_number = 1").select(*bag, F.col("submission_id").alias("first_submission_id"))
    return copies.where("copy_number > 1").join(first, bag, "inner").select(
        "submission_id", "team_id", "first_submission_id", "copy_number", "row_count"
    )
