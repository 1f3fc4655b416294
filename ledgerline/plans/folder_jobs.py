"""Jobs over a batch folder: one function per report or pipeline step, each ``(spark, folder)``.

``folder`` holds the batch tables as ``<table>.parquet`` (see
:mod:`ledgerline.sources.tables`). Jobs that write (stores, staging, archive,
export, streams) do so in a fresh run folder under the session's shared
checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import browse, checks, coverage, dimensions, layout, publish, reconcile, resends, rows, summary
from ledgerline.plans import files as file_plans
from ledgerline.plans import publish as publish_plans
from ledgerline.plans import repair
from ledgerline.plans import seed as seed_plans
from ledgerline.plans import team_workbooks as workbook_plans
from ledgerline.plans import validate as validate_plans
from ledgerline.sources.fs import new_work_dir
from ledgerline.sources.stores import AnalyticsStore, LedgerStore, RawArchive, SnapshotTable, StageStore, TeamExport
from ledgerline.sources.tables import LEDGER, LEDGER_COLUMNS, TEAMS, USERS, Batch, read_table, table_path
from ledgerline.sources.workbooks import workbook_scan as scan_files
from ledgerline.spec import BROWSE_PAGE_SIZE, DEFAULT_LIMIT, STAGE_PAGE_SIZE
from ledgerline.streaming import file_validation, sync

# What the browse screen opens on in these jobs: the team with the largest ledger share.
BROWSE_TEAM = "Varejo Região Norte"
REVIEW_SHEET = "CONTABIL"
USERS_TEAM = 3


def _batch(spark: SparkSession, folder: str) -> Batch:
    return Batch.from_folder(spark, folder)


def _checked_batch(spark: SparkSession, folder: str) -> Batch:
    """A batch whose typed rows are written once, for jobs that run several checks."""
    return Batch.from_folder(spark, folder, save_rows=True)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


# Layout of the workbooks ---------------------------------------------------

def unsupported_files(spark, folder):
    return layout.unsupported_files(_batch(spark, folder))


def select_sheets(spark, folder):
    return layout.select_sheets(_batch(spark, folder))


def promote_headers(spark, folder):
    return layout.promote_headers(_batch(spark, folder))


def discover_months(spark, folder):
    return layout.discover_months(_batch(spark, folder))


def month_label_dates(spark, folder):
    return layout.month_label_dates(_batch(spark, folder))


# Rows and cells ----------------------------------------------------------------

def project_keys(spark, folder):
    return rows.project_keys(_batch(spark, folder))


def coerce_amounts(spark, folder):
    return rows.coerce_amounts(_batch(spark, folder))


def union_sheets(spark, folder):
    return rows.union_sheets(_batch(spark, folder))


def unpivot_months(spark, folder):
    return rows.unpivot_months(_batch(spark, folder))


def drop_zero_cells(spark, folder):
    return rows.drop_zero_cells(_batch(spark, folder))


def cell_numbers(spark, folder):
    return rows.cell_numbers(_checked_batch(spark, folder))


# Checks and verdicts ---------------------------------------------------------------

def check_keys(spark, folder):
    return checks.check_keys(_batch(spark, folder))


def check_amounts(spark, folder):
    return checks.check_amounts(_batch(spark, folder))


def check_required_sheets(spark, folder):
    return checks.check_required_sheets(_batch(spark, folder))


def check_month_columns(spark, folder):
    return checks.check_month_columns(_batch(spark, folder))


def check_constraints(spark, folder):
    return checks.check_constraints(_checked_batch(spark, folder))


def ingest_counts(spark, folder):
    return checks.ingest_counts(_batch(spark, folder))


def submission_verdict(spark, folder):
    return checks.submission_verdict(_checked_batch(spark, folder))


def issue_text(spark, folder):
    return summary.issue_text(_checked_batch(spark, folder))


def batch_verdict_by_team(spark, folder):
    return summary.batch_verdict_by_team(_checked_batch(spark, folder))


# Reconciliation ------------------------------------------------------------------------

def pivot_sheets(spark, folder):
    return reconcile.pivot_sheets(_checked_batch(spark, folder)).drop("diff")


def reconcile_balance(spark, folder):
    return reconcile.reconcile_balance(_checked_batch(spark, folder))


def worst_imbalances(spark, folder):
    return reconcile.worst_imbalances(_checked_batch(spark, folder)).select(
        "submission_id", "rank", "cod", "segmentos", "month", "diff"
    )


def imbalance_report(spark, folder):
    return reconcile.imbalance_report(_checked_batch(spark, folder))


def format_brl_amounts(spark, folder):
    return reconcile.format_brl_amounts(_checked_batch(spark, folder))


def batch_worst_imbalances(spark, folder):
    return reconcile.batch_worst_imbalances(_checked_batch(spark, folder), 100)


# Publication (read-only views) --------------------------------------------------------------

def attach_team(spark, folder):
    return publish.attach_team(_batch(spark, folder))


def next_version(spark, folder):
    return publish.next_version(_checked_batch(spark, folder))


def melt_to_ledger(spark, folder):
    return publish.melt_to_ledger(_checked_batch(spark, folder))


def unchanged_resends(spark, folder):
    return resends.unchanged_resends(_checked_batch(spark, folder))


def published_count(spark, folder):
    return publish.published_count(_checked_batch(spark, folder))


# Browsing the ledger --------------------------------------------------------------------

def filter_ledger(spark, folder):
    return browse.filter_ledger(_ledger(spark, folder), BROWSE_TEAM)


def filter_sheet(spark, folder):
    return browse.filter_sheet(_ledger(spark, folder), REVIEW_SHEET).select(*LEDGER_COLUMNS)


def version_history(spark, folder):
    return browse.version_history(_ledger(spark, folder))


def format_version_labels(spark, folder):
    return browse.format_version_labels(_ledger(spark, folder))


def ledger_count(spark, folder):
    return browse.ledger_count(_ledger(spark, folder), BROWSE_PAGE_SIZE)


def latest_snapshot(spark, folder):
    return browse.latest_snapshot(_ledger(spark, folder))


def ledger_page(spark, folder):
    """The second page of the whole ledger."""
    return browse.ledger_page(_ledger(spark, folder), limit=DEFAULT_LIMIT, offset=DEFAULT_LIMIT)


def display_view(spark, folder):
    """The first browse page of the default team's latest version, as the browse table shows it."""
    return browse.browse_page(_ledger(spark, folder), BROWSE_TEAM, None, BROWSE_PAGE_SIZE, 0)


def latest_month_totals(spark, folder):
    return browse.latest_month_totals(_ledger(spark, folder))


def version_changes(spark, folder):
    return browse.version_changes(_ledger(spark, folder))


def consolidated_figures(spark, folder):
    return browse.consolidated_figures(read_table(spark, folder, "teams"), _ledger(spark, folder))


def missing_reports(spark, folder):
    return coverage.missing_reports(read_table(spark, folder, "teams"), _ledger(spark, folder))


def forecast_history(spark, folder):
    return coverage.forecast_history(read_table(spark, folder, "teams"), _ledger(spark, folder))


def list_teams(spark, folder):
    return browse.list_teams(read_table(spark, folder, "teams"))


def team_version_catalog(spark, folder):
    return browse.team_version_catalog(read_table(spark, folder, "teams"), _ledger(spark, folder))


def ledger_scan(spark, folder):
    """The ledger table with its ten typed columns; an absent table reads as zero rows."""
    from ledgerline.sources.fs import exists

    if not exists(spark, table_path(folder, "ledger")):
        return spark.createDataFrame([], LEDGER)
    return _ledger(spark, folder).select(*LEDGER_COLUMNS)


def table_scan(spark, folder):
    """The ledger table of the analytics store at ``folder``, read whole by name."""
    return AnalyticsStore(spark, folder).table("ledger")


# Teams and users ---------------------------------------------------------------------------

def _users(spark, folder):
    users, _ = dimensions.upsert_users(read_table(spark, folder, "user_records"), read_table(spark, folder, "teams"))
    return users


def check_users(spark, folder):
    return dimensions.check_users(read_table(spark, folder, "user_records"), read_table(spark, folder, "teams"))


def clean_user_ids(spark, folder):
    return dimensions.clean_user_ids(read_table(spark, folder, "user_records"), read_table(spark, folder, "logins"))


def users_by_team(spark, folder):
    return dimensions.users_by_team(_users(spark, folder), USERS_TEAM)


def lookup_users(spark, folder):
    return dimensions.lookup_users(read_table(spark, folder, "logins"), _users(spark, folder))


def upsert_teams(spark, folder):
    """Apply the team changes and write the result as a new teams snapshot; returns it read back."""
    root = new_work_dir(spark, "teams")
    table = SnapshotTable(spark, f"{root}/teams", seed_plans.TEAMS_STORE)
    table.write(read_table(spark, folder, "teams").select("id", "name", F.lit(None).cast("timestamp").alias("updated_at")))
    merged, rejected = dimensions.upsert_teams(table.read(), read_table(spark, folder, "team_changes"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_changes")
    table.write(seed_plans.upsert_by_id(table.read(), merged, ["name"]))
    return table.read().select("id", "name")


def upsert_users(spark, folder):
    """Apply user records to an empty users table; quarantine failures; returns the new snapshot."""
    root = new_work_dir(spark, "users")
    table = SnapshotTable(spark, f"{root}/users", USERS).create()
    users, quarantine = dimensions.upsert_users(
        read_table(spark, folder, "user_records"), read_table(spark, folder, "teams"), table.read()
    )
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    columns = ["email", "name", "team_id", "role"]
    table.write(seed_plans.upsert_by_id(table.read(), users, columns))
    return table.read().select("id", *columns)


def seed_load(spark, folder):
    """Create the teams, users and ledger stores and upsert the team seed (its folder column dropped)."""
    root = new_work_dir(spark, "stores")
    teams, _, _ = seed_plans.load_seed(spark, root, read_table(spark, folder, "teams"))
    return teams.read().select("id", "name")


# Staging, archive and export -------------------------------------------------------------

def _staged_batch(spark, folder):
    return _checked_batch(spark, folder), StageStore(spark, f"{new_work_dir(spark, 'stage')}/staged")


def stage_write(spark, folder):
    return validate_plans.stage_write(*_staged_batch(spark, folder))


def stage_scan(spark, folder):
    """The staged rows of the newest staged submission, one value per month label in a map."""
    batch, stage = _staged_batch(spark, folder)
    validate_plans.stage_judged(batch, stage)
    return validate_plans.staged_wide(stage, validate_plans.newest_staged(batch))


def stage_page(spark, folder):
    staged = stage_write(spark, folder)
    n = F.row_number().over(Window.partitionBy("submission_id").orderBy("sheet_index", "row_num"))
    return staged.select(
        "submission_id", "sheet_index", "row_num", F.ceil(n / F.lit(STAGE_PAGE_SIZE)).cast("int").alias("page")
    )


def _archive_rows(batch: Batch) -> DataFrame:
    subs = layout.readable(batch).select("submission_id", "team_id")
    sheets = batch.workbook_sheets.select("submission_id", "sheet_index", F.col("sheet_name").alias("sheet"), "headers")
    return batch.sheet_rows.join(sheets, ["submission_id", "sheet_index"], "inner").join(subs, "submission_id", "inner").select(
        "team_id", "submission_id", "sheet", "row_num", "headers", "cells"
    )


def raw_archive_append(spark, folder):
    archive = RawArchive(spark, f"{new_work_dir(spark, 'archive')}/raw")
    archive.append(_archive_rows(_batch(spark, folder)))
    return archive.read().select("team_id", "submission_id", "sheet", "row_num", "headers", "cells")


def team_export(spark, folder):
    root = new_work_dir(spark, "export")
    archive = RawArchive(spark, f"{root}/raw")
    archive.append(_archive_rows(_batch(spark, folder)))
    export = TeamExport(spark, f"{root}/analytics/raw_by_team")
    export.export(archive.read())
    return export.read().select("team_id", "submission_id", "sheet", "row_num", "headers", "cells")


# End-to-end pipelines --------------------------------------------------------------------

def validate_submissions(spark, folder):
    root = new_work_dir(spark, "validate")
    return validate_plans.validate_submissions(_batch(spark, folder), root, StageStore(spark, f"{root}/staged"))


def repair_submissions(spark, folder):
    """Repair the cells that are only written wrongly, judge their submissions again and stage those accepted."""
    root = new_work_dir(spark, "repair")
    return repair.repair_submissions(_checked_batch(spark, folder), root, StageStore(spark, f"{root}/staged"))


def _store_with_ledger(spark, folder, root) -> LedgerStore:
    store = LedgerStore(spark, f"{root}/ledger").create()
    store.import_rows(_ledger(spark, folder))
    return store


def ledger_append(spark, folder):
    root = new_work_dir(spark, "ledger")
    store = _store_with_ledger(spark, folder, root)
    publish_plans.publish_batch(_checked_batch(spark, folder), store, f"{root}/run")
    return store.read()


def publish_submissions(spark, folder):
    root = new_work_dir(spark, "publish")
    store = _store_with_ledger(spark, folder, root)
    batch = _batch(spark, folder)
    validate_plans.validate_submissions(batch, f"{root}/validate", StageStore(spark, f"{root}/staged"))
    return publish_plans.publish_batch(batch, store, f"{root}/run")


def publish_concurrently(spark, folder):
    """Judge a batch once, then let four publishers add it to one ledger at the same time."""
    root = new_work_dir(spark, "publishers")
    store = _store_with_ledger(spark, folder, root)
    batch = _batch(spark, folder)
    validate_plans.validate_submissions(batch, f"{root}/validate")
    return publish_plans.publish_concurrently(batch, store, root)


def publish_reviewed_submissions(spark, folder, decisions):
    """Stage the submissions of a folder for review, then publish those that ``decisions`` release."""
    root = new_work_dir(spark, "review")
    store = _store_with_ledger(spark, folder, root)
    stage = StageStore(spark, f"{root}/staged")
    batch = publish_plans.stage_for_review(_batch(spark, folder), stage, f"{root}/validate")
    return publish_plans.publish_reviewed(batch, decisions, store, stage, f"{root}/run")


def process_and_publish_batch(spark, folder):
    root = new_work_dir(spark, "process")
    store = _store_with_ledger(spark, folder, root)
    stage = StageStore(spark, f"{root}/staged")
    return publish_plans.process_and_publish(_batch(spark, folder), store, stage, f"{root}/run")


# Workbook files ------------------------------------------------------------------------------

def workbook_scan(spark, folder):
    return scan_files(read_table(spark, folder, "workbook_files"))


def team_workbooks(spark, folder):
    """Write the latest figures of every team as a workbook and read the files back."""
    root = f"{new_work_dir(spark, 'team-workbooks')}/envios"
    workbook_plans.write_team_workbooks(read_table(spark, folder, "teams"), _ledger(spark, folder), root)
    return workbook_plans.read_team_workbooks(spark, root)


def validate_workbook_files(spark, folder):
    root = new_work_dir(spark, "files")
    return file_plans.validate_workbook_files(spark, read_table(spark, folder, "workbook_files"), root)


def publish_workbook_files(spark, folder):
    root = new_work_dir(spark, "publish-files")
    files, teams = read_table(spark, folder, "workbook_files"), read_table(spark, folder, "teams")
    return file_plans.publish_workbook_files(files, teams, _store_with_ledger(spark, folder, root), f"{root}/run")


def streaming_validate_workbook_files(spark, folder):
    """Stream the file listing table through the validator until drained; return the verdicts."""
    root = new_work_dir(spark, "file-stream")
    stream = file_validation.listing_stream(spark, table_path(folder, "workbook_files"))
    q = file_validation.start_file_validation(spark, stream, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return file_validation.file_verdicts(spark, f"{root}/out")


def incremental_sync(spark, folder):
    """Replicate a ledger store (loaded from the ledger table) into a replica, then read the replica."""
    root = new_work_dir(spark, "sync")
    store = _store_with_ledger(spark, folder, root)
    sync.sync_once(spark, store, f"{root}/replica", f"{root}/checkpoint")
    return sync.read_replica(spark, f"{root}/replica")

