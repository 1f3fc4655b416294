"""From accepted submissions to ledger rows: team names, versions and the melt.

Versions are counted per team *name*: the next version of a name is the
highest version stored under it plus the submission's rank among this
batch's publishable submissions of that name, by ``(submitted_at,
submission_id)``. The rank runs over the submission list (one row per
submission), never over ledger rows, and is computed split by split, so a
team sending a large share of the submissions does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.checks import submission_verdict
from ledgerline.operators.ranking import row_number_within
from ledgerline.operators.rows import data_rows, month_cells
from ledgerline.sources.tables import Batch


def attach_team(batch: Batch) -> DataFrame:
    """Each submission's chosen team id with the team's current name, or null when unknown."""
    teams = batch.team_ids.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"), F.lit(True).alias("hit"))
    return batch.submissions.select("submission_id", "team_id").join(teams, "team_id", "left").select(
        "submission_id", "team_id", "team_name", F.coalesce("hit", F.lit(False)).alias("known")
    )


def accepted(batch: Batch) -> DataFrame:
    """Accepted submissions with their team name and submission time."""

    def build():
        ok = submission_verdict(batch).where("accepted").select("submission_id")
        subs = batch.submissions.select("submission_id", "submitted_at").join(ok, "submission_id", "left_semi")
        return subs.join(attach_team(batch).select("submission_id", "team_name"), "submission_id", "inner")

    return batch.memo("accepted", build)


def publishable_cells(batch: Batch) -> DataFrame:
    """Non-zero month cells of accepted submissions, from all required sheets."""

    def build():
        cells = month_cells(batch, "month_date", "value", "amount").where(F.col("value").isNotNull() & (F.col("value") != 0))
        return cells.join(accepted(batch).select("submission_id"), "submission_id", "left_semi")

    return batch.memo("publishable_cells", build)


def cell_counts(batch: Batch) -> DataFrame:
    """Per accepted submission with something to publish: the number of ledger rows it adds."""

    def build():
        # The amounts alone, so that no other field of the cells is read.
        amounts = data_rows(batch).select("submission_id", F.explode("months.value").alias("value")).where(F.col("value") != 0)
        own = amounts.join(accepted(batch).select("submission_id"), "submission_id", "left_semi")
        return batch.shared(own.groupBy("submission_id").agg(F.count(F.lit(1)).alias("inserted_rows")), "cell-counts")

    return batch.memo("cell_counts", build)


def version_base(ledger: DataFrame) -> DataFrame:
    """Highest stored version per team name."""
    return ledger.groupBy("team_name").agg(F.max("version").cast("int").alias("base"))


def next_version(batch: Batch, ledger: DataFrame | None = None) -> DataFrame:
    """Next version of its team name for each accepted submission with rows to publish."""

    def build():
        stored = batch.ledger if ledger is None else ledger
        subs = accepted(batch).join(cell_counts(batch).select("submission_id"), "submission_id", "left_semi")
        ranked = row_number_within(
            subs.select("submission_id", "team_name", "submitted_at"), ["team_name"], ["submitted_at", "submission_id"]
        ).select("submission_id", "team_name", F.col("rank").cast("int"))
        if stored is None:
            return ranked.select("*", F.col("rank").alias("version"))
        return ranked.join(version_base(stored), "team_name", "left").select(
            "submission_id", "team_name", "rank", (F.coalesce("base", F.lit(0)) + F.col("rank")).cast("int").alias("version")
        )

    key = "next_version" if ledger is None else f"next_version_{id(ledger)}"
    return batch.memo(key, build)


def melt_to_ledger(batch: Batch, published_at: Column | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """One ledger row per non-zero month cell of an accepted submission, stamped and dated."""
    stamp = F.current_timestamp() if published_at is None else published_at
    versions = next_version(batch, ledger).select("submission_id", "team_name", "version")
    return publishable_cells(batch).join(versions, "submission_id", "inner").select(
        "submission_id",
        F.col("cod").cast("smallint").alias("cod"),
        "itens_periodo",
        "segmentos",
        "file_paths",
        "sheet_name",
        "team_name",
        F.col("month_date").alias("dat_ref"),
        F.col("amount").alias("value"),
        "version",
        stamp.cast("timestamp").alias("updated_at"),
    )


def published_count(batch: Batch, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows each published submission adds, with its version."""
    return next_version(batch, ledger).join(cell_counts(batch), "submission_id", "inner").select(
        "submission_id", "version", F.col("inserted_rows").cast("bigint")
    )
