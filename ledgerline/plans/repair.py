"""Repair submissions whose segments or amounts are only written wrongly, and judge them again.

Cells that a check has reported are read once more with the leniency of a
person: a segment in another case or spacing, an amount as Brazilian text. The
submitted rows stay as they are; the corrections are a table of their own, and
the repaired rows exist only where they are judged and staged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITE_SPACE, unicode_trim
from ledgerline.operators.checks import check_amounts, check_keys, submission_verdict
from ledgerline.plans.validate import stage_judged
from ledgerline.sources.fs import saved
from ledgerline.sources.stores import StageStore
from ledgerline.sources.tables import Batch

#: ``1,5``, ``R$ 1.234,50`` or ``-R$ 10``: sign, whole part with or without groups of three, decimals.
BRAZILIAN_AMOUNT = rf"^{WHITE_SPACE}*(-?)(?:R\${WHITE_SPACE}*)?([0-9]{{1,3}}(?:\.[0-9]{{3}})+|[0-9]+)(?:,([0-9]+))?{WHITE_SPACE}*$"

ROW = ["submission_id", "sheet_index", "row_num"]


def plain_amount(text: Column) -> Column:
    """A Brazilian amount as a plain decimal, or null for any other text."""
    sign, whole, decimals = (F.regexp_extract(text, BRAZILIAN_AMOUNT, i) for i in (1, 2, 3))
    number = F.concat(sign, F.replace(whole, F.lit("."), F.lit("")), F.when(decimals != "", F.concat(F.lit("."), decimals)).otherwise(""))
    return F.when(text.rlike(BRAZILIAN_AMOUNT), number)


def known_segment(text: Column, segments: tuple[str, ...]) -> Column:
    """The segment that a text names but for case and white space, or null."""
    plain = F.lower(F.regexp_replace(unicode_trim(text), f"{WHITE_SPACE}+", " "))
    return F.coalesce(*[F.when(plain == s.lower(), F.lit(s)) for s in segments])


def corrections(batch: Batch) -> DataFrame:
    """Every reported cell with its place, its text and, where it can be repaired, the new text."""
    keys = check_keys(batch).select(
        *ROW, "sheet_name", "position", "field", "actual",
        F.when(F.col("field") == "Segmentos", known_segment(F.col("actual"), batch.spec.segments)).alias("repaired"),
    )
    amounts = check_amounts(batch).select(
        *ROW, "sheet_name", "position", F.col("label").alias("field"), "actual", plain_amount(F.col("actual")).alias("repaired")
    )
    return keys.unionAll(amounts)


def repaired_batch(batch: Batch, found: DataFrame) -> Batch:
    """The submissions of ``found`` as a batch of their own, with the corrected cells in place."""
    ids = found.select("submission_id").distinct()
    changes = found.where("repaired IS NOT NULL").groupBy(*ROW).agg(
        F.map_from_entries(F.collect_set(F.struct("position", "repaired"))).alias("changes")
    )
    rows = batch.sheet_rows.join(ids, "submission_id", "left_semi").join(changes, ROW, "left")
    cells = F.transform("cells", lambda cell, i: F.coalesce(F.try_element_at("changes", i), cell))
    return replace(
        batch, submissions=batch.submissions.join(ids, "submission_id", "left_semi"),
        sheet_rows=rows.select(*ROW, F.when(F.col("changes").isNull(), F.col("cells")).otherwise(cells).alias("cells")),
        save_rows=True, derived={},
    )


def repair_submissions(batch: Batch, run_root: str, stage: StageStore) -> DataFrame:
    """Repair and judge every submission with a reported key or amount; stage those accepted now.

    Writes ``<run_root>/corrections``. Returns a row per submission: how many
    cells were changed, how many reported ones stay open, and the new verdict.
    """
    corrections(batch).write.mode("overwrite").parquet(f"{run_root}/corrections")
    found = batch.spark.read.parquet(f"{run_root}/corrections")
    repaired = repaired_batch(batch, found)
    verdicts = saved(submission_verdict(repaired), "repaired-verdicts")
    repaired.derived["submission_verdict"] = verdicts
    stage_judged(repaired, stage)
    counts = found.groupBy("submission_id").agg(
        F.count("repaired").alias("repaired_cells"), F.count_if(F.col("repaired").isNull()).alias("open_cells")
    )
    return counts.join(verdicts, "submission_id").select(
        "submission_id", "repaired_cells", "open_cells", "accepted", "first_rule", "issue_count"
    )
