"""Validate a folder of workbook files directly, and take the accepted ones to the ledger.

Each file is a submission. Its decoded rows are written once to the run folder
(decoding is the costly, Python-side step), then turned into the batch tables
and judged by the same checks as submitted workbooks. When files are published,
the folder a file lies in names its team.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.publish import attach_team
from ledgerline.plans.publish import publish_batch
from ledgerline.plans.validate import validate_submissions
from ledgerline.sources.stores import LedgerStore
from ledgerline.sources.tables import Batch
from ledgerline.sources.workbooks import decode_files, to_batch, with_submission_ids
from ledgerline.spec import DEFAULT_SPEC, SubmissionSpec

FILE_VERDICT_COLUMNS = ("path", "accepted", "first_rule", "issue_count", "valid_count", "invalid_count")


def folder_team(path: Column) -> Column:
    """The team id in a path's folder ``equipe_NN`` (``equipe_03`` is 3), or null."""
    return F.regexp_extract(path, r"(?:^|[/\\])equipe_([0-9]+)[/\\]", 1).try_cast("smallint")


def file_batch(
    spark: SparkSession,
    files: DataFrame,
    run_root: str,
    spec: SubmissionSpec = DEFAULT_SPEC,
    teams: DataFrame | None = None,
) -> tuple[Batch, DataFrame]:
    """Decode ``files`` into a batch; returns the batch and its ``(submission_id, path)`` map.

    With ``teams``, each file is sent for the team of its folder.
    """
    decode_files(files).write.mode("overwrite").parquet(f"{run_root}/decoded")
    team = F.lit(None).cast("smallint") if teams is None else folder_team(F.col("path"))
    listing = with_submission_ids(files).select("submission_id", "path", "modification_time", team.alias("team_id"))
    listing.write.mode("overwrite").parquet(f"{run_root}/listing")
    listing = spark.read.parquet(f"{run_root}/listing")
    submissions, sheets, rows = to_batch(listing, spark.read.parquet(f"{run_root}/decoded"))
    batch = Batch(
        spark=spark,
        submissions=submissions,
        workbook_sheets=sheets,
        sheet_rows=rows,
        teams=teams,
        ledger=None,
        spec=spec,
        check_teams=teams is not None,
    )
    return batch, listing.select("submission_id", "path")


def _judge(batch: Batch, paths: DataFrame, run_root: str) -> DataFrame:
    """Verdicts of a batch of files by path; writes ``<run_root>/issues`` keyed by path."""
    verdicts = validate_submissions(batch, f"{run_root}/validate")
    issues = batch.spark.read.parquet(f"{run_root}/validate/issues").drop("ord")
    issues.join(paths, "submission_id", "inner").write.mode("overwrite").parquet(f"{run_root}/issues")
    return verdicts.join(paths, "submission_id", "inner")


def validate_workbook_files(spark: SparkSession, files: DataFrame, run_root: str, spec: SubmissionSpec = DEFAULT_SPEC) -> DataFrame:
    """One verdict per ``.xlsx`` file; writes ``<run_root>/issues`` keyed by path.

    Unreadable files are judged ``unreadable_file``; one bad file never fails
    the others.
    """
    return _judge(*file_batch(spark, files, run_root, spec), run_root).select(*FILE_VERDICT_COLUMNS)


def publish_workbook_files(
    files: DataFrame,
    teams: DataFrame,
    store: LedgerStore,
    run_root: str,
    published_at: dt.datetime | None = None,
) -> DataFrame:
    """Judge every file and publish the accepted ones as new versions of their folder's team.

    One row per ``.xlsx`` file: its team's name, the verdict, and the version
    and number of ledger rows it added. The store remembers each file by path
    and content, so a rerun or a restart adds nothing.
    """
    batch, paths = file_batch(files.sparkSession, files, run_root, teams=teams)
    verdicts = _judge(batch, paths, run_root)
    published = publish_batch(batch, store, f"{run_root}/publish", published_at, ties=paths)
    return (
        verdicts.join(attach_team(batch).select("submission_id", "team_name"), "submission_id", "inner")
        .join(published.select("submission_id", "version", "inserted_rows"), "submission_id", "left")
        .select(
            "path", "team_name", "accepted", "first_rule", "version",
            F.coalesce("inserted_rows", F.lit(0)).cast("bigint").alias("inserted_rows"),
        )
    )


def file_issues(spark: SparkSession, run_root: str) -> DataFrame:
    return spark.read.parquet(f"{run_root}/issues")
