"""Input tables of a submission batch, read with explicit schemas.

A batch folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``submissions`` - one row per workbook sent, with the team the sender chose;
* ``workbook_sheets`` - one row per sheet of each decoded workbook, with its
  physical first row as ``headers`` (or one row with ``read_error`` set);
* ``sheet_rows`` - the data rows of the sheets, cells as text;
* ``teams``, ``team_changes``, ``user_records``, ``logins`` - dimensions;
* ``ledger`` - published versions, one row per non-zero month cell;
* ``workbook_files`` - raw files of a landing folder, as a binary-file listing.

Explicit schemas keep Parquet from inferring types (partition columns as
``int``, timestamps without zone) and make an absent column an error rather
than a silent null.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.fs import saved
from ledgerline.spec import DEFAULT_SPEC, SubmissionSpec

SUBMISSIONS = "submission_id bigint, team_id smallint, file_name string, submitted_by string, submitted_at timestamp"
WORKBOOK_SHEETS = "submission_id bigint, sheet_index int, sheet_name string, headers array<string>, read_error string"
SHEET_ROWS = "submission_id bigint, sheet_index int, row_num int, cells array<string>"
TEAMS = "id smallint, name string, file_paths string"
TEAM_CHANGES = "change_id bigint, id smallint, name string, changed_at timestamp"
USER_RECORDS = (
    "record_id bigint, id string, email string, name string, team_id smallint, role string, received_at timestamp"
)
LOGINS = "login_id bigint, user_id string, logged_at timestamp"
LEDGER = (
    "cod smallint, itens_periodo string, segmentos string, file_paths string, sheet_name string, "
    "team_name string, dat_ref date, value decimal(38,10), version smallint, updated_at timestamp"
)
LEDGER_COLUMNS = (
    "cod", "itens_periodo", "segmentos", "file_paths", "sheet_name",
    "team_name", "dat_ref", "value", "version", "updated_at",
)
WORKBOOK_FILES = "path string, modification_time timestamp, length bigint, content binary"
USERS = "id string, email string, name string, team_id smallint, role string, updated_at timestamp"

SCHEMAS = {
    "submissions": SUBMISSIONS,
    "workbook_sheets": WORKBOOK_SHEETS,
    "sheet_rows": SHEET_ROWS,
    "teams": TEAMS,
    "team_changes": TEAM_CHANGES,
    "user_records": USER_RECORDS,
    "logins": LOGINS,
    "ledger": LEDGER,
    "workbook_files": WORKBOOK_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one batch table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Batch:
    """The tables of one validation run.

    Derived frames (readable submissions, sheet layouts, typed rows, issues)
    are built lazily from these and memoised per batch, so every check of a
    run shares one logical plan for the decoded rows.
    """

    spark: SparkSession
    submissions: DataFrame
    workbook_sheets: DataFrame
    sheet_rows: DataFrame
    teams: DataFrame | None = None
    ledger: DataFrame | None = None
    spec: SubmissionSpec = DEFAULT_SPEC
    check_teams: bool = True
    save_rows: bool = False
    derived: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, spec: SubmissionSpec = DEFAULT_SPEC, save_rows: bool = False
    ) -> "Batch":
        return cls(
            spark=spark,
            submissions=read_table(spark, folder, "submissions"),
            workbook_sheets=read_table(spark, folder, "workbook_sheets"),
            sheet_rows=read_table(spark, folder, "sheet_rows"),
            teams=read_table(spark, folder, "teams"),
            ledger=read_table(spark, folder, "ledger"),
            spec=spec,
            save_rows=save_rows,
        )

    def memo(self, key: str, build):
        if key not in self.derived:
            self.derived[key] = build()
        return self.derived[key]

    def shared(self, df: DataFrame, name: str) -> DataFrame:
        """A frame many checks read: written once when the batch asks for it."""
        return saved(df, name) if self.save_rows else df

    @cached_property
    def team_ids(self) -> DataFrame:
        return self.teams.select("id", "name").where("id IS NOT NULL")
