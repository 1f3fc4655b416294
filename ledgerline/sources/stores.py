"""Parquet stores: the versioned ledger, staged rows, dimension snapshots, archive and export.

Plain Parquet has no transactions, so the ledger keeps a log: numbered entries,
each created only if its number is still free, so that any number of publishers
can work at once and all see one order. An entry names a small table of either
claims or commits. A publisher claims its versions first, then writes their rows
under a run of its own, and commits them last. Whoever finds the next number
taken looks at the store again before the next try. Readers see committed
versions only, so a run that stops on the way leaves files nobody reads, and
its retry takes over the versions it had claimed.

Dimension tables are written as numbered snapshots; a new snapshot never
overwrites the folder being read, and only snapshots Spark marked complete
(``_SUCCESS``) are visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.folders import folder_name, replace_folders
from ledgerline.sources.fs import create_new, exists, fs_path, list_names, saved
from ledgerline.sources.tables import LEDGER_COLUMNS

LEDGER_STORE = (
    "cod smallint, itens_periodo string, segmentos string, file_paths string, sheet_name string, "
    "dat_ref date, value decimal(38,10), updated_at timestamp, team_name string, version int, run string"
)
CLAIMS, COMMITS = "claims", "commits"
ENTRIES = {
    CLAIMS: "submission_id bigint, team_name string, version int, row_count bigint",
    COMMITS: "submission_id bigint, team_name string, version int, row_count bigint, run string, updated_at timestamp, committed_at timestamp",
}
STAGED = (
    "sheet_name string, sheet_index int, row_num int, cod bigint, itens_periodo string, segmentos string, "
    "file_paths string, months array<struct<label:string,value:double,raw:string,month_date:date,amount:decimal(38,10)>>, "
    "labels array<string>, submission_id bigint"
)
RAW_ARCHIVE = "submission_id bigint, sheet string, row_num int, headers array<string>, cells array<string>, team_id smallint"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _dynamic_overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


class LedgerStore:
    """The published ledger, partitioned by team name, version and run, with a log of claims and commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/log"

    def create(self) -> "LedgerStore":
        """Create the folders of the store if absent; existing data is left alone."""
        for path in (self.data_path, self.log_path, *(f"{self.root}/{kind}" for kind in ENTRIES)):
            fs, folder = fs_path(self.spark, path)
            fs.mkdirs(folder)
        return self

    def _entered(self, kind: str, entries: DataFrame | None = None) -> DataFrame:
        """The rows of all log entries of a kind, or of those in ``entries (value)``."""
        entries = self.spark.read.text(self.log_path) if entries is None else entries
        rows = self.spark.read.schema(f"{ENTRIES[kind]}, entry string").parquet(f"{self.root}/{kind}")
        return rows.join(entries.withColumnRenamed("value", "entry"), "entry", "left_semi").drop("entry")

    def claims(self) -> DataFrame:
        """Versions that a publisher has taken for a submission, published yet or not."""
        return self._entered(CLAIMS)

    def commits(self, entries: DataFrame | None = None) -> DataFrame:
        """A row per published version, with the run that wrote it."""
        return self._entered(COMMITS, entries)

    def enter(self, kind: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """Add what ``rows`` makes of the store as it is now, and return it.

        It is called again whenever another entry came first, so its result
        always follows from all entries before its own.
        """
        columns = [field.split()[0] for field in ENTRIES[kind].split(", ")]
        while True:
            number = sum(name.isdigit() for name in list_names(self.spark, self.log_path))
            entry = f"{kind}-{uuid.uuid4().hex}"
            path = f"{self.root}/{kind}/entry={entry}"
            rows().select(*columns).write.parquet(path)
            if create_new(self.spark, f"{self.log_path}/{number:012d}", entry):
                return self.spark.read.schema(ENTRIES[kind]).parquet(path)

    def files(self) -> DataFrame:
        """All data files, committed or not."""
        return self.spark.read.schema(LEDGER_STORE).parquet(self.data_path)

    def rows_of(self, commits: DataFrame) -> DataFrame:
        """The ledger rows of these commits; the folders of others are not read."""
        return self.files().join(commits, ["team_name", "version", "run"], "left_semi").select(*LEDGER_COLUMNS)

    def read(self) -> DataFrame:
        """Committed ledger rows with the ten ledger columns (``version`` as int)."""
        return self.rows_of(self.commits())

    def latest_snapshot(self) -> DataFrame:
        """Rows of each team name's highest committed version.

        The latest versions come from the log, a small table, so the
        scan prunes the directories of every older version at run time.
        """
        latest = self.commits().groupBy("team_name").agg(F.max(F.struct("version", "run")).alias("latest"))
        # A comparison on the small side lets the optimizer treat it as a
        # pruning filter and skip the data of older versions.
        return self.rows_of(latest.select("team_name", "latest.*").where(F.col("version") >= F.lit(-(2**31))))

    def version_history(self) -> DataFrame:
        """Committed versions per team name with last update time and row count, from the log alone."""
        return self.commits().groupBy("team_name", "version").agg(
            F.max("updated_at").alias("last_updated"), F.sum("row_count").cast("bigint").alias("row_count")
        ).select("team_name", F.col("version").cast("smallint"), "last_updated", "row_count")

    def import_rows(self, ledger: DataFrame) -> None:
        """Load existing ledger rows, once, as committed versions without a submission."""
        if not self.commits().where(F.col("submission_id").isNull()).isEmpty():
            return
        run = f"import-{uuid.uuid4().hex}"
        self.write_versions(ledger, run)
        versions = ledger.groupBy("team_name", "version").agg(
            F.count(F.lit(1)).alias("row_count"), F.max("updated_at").alias("updated_at")
        )
        self.commit(versions.withColumn("submission_id", F.lit(None).cast("bigint")), run)

    def write_versions(self, rows: DataFrame, run: str, melt: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Write the rows of new versions under the name of a run; they stay invisible until committed.

        Rows are clustered by ``(team_name, version)`` so each version folder
        gets few files; a version is one submission's cells, so even a team
        holding most of the ledger is spread over many tasks. ``melt`` makes
        ledger rows, ``run`` included, of rows in another shape once they are clustered.
        """
        named = rows.withColumns({"version": F.col("version").cast("int"), "run": F.lit(run)})
        columns = [*[c for c in LEDGER_COLUMNS if c != "version"], "version", "run"]
        ledger_rows = lambda dealt: (melt(dealt) if melt else dealt).select(*columns)
        replace_folders(named.repartition("team_name", "version"), self.data_path, "team_name", "version", "run", made=ledger_rows)

    def commit(self, versions: DataFrame, run: str) -> None:
        """Make the versions that a run has written count, last; those that count already stay as they are."""
        versions = versions.select(
            "submission_id", "team_name", F.col("version").cast("int"), F.col("row_count").cast("bigint"), F.lit(run).alias("run"),
            F.col("updated_at").cast("timestamp"), F.current_timestamp().alias("committed_at"),
        )
        self.enter(COMMITS, lambda: versions.join(self.commits(), ["team_name", "version"], "left_anti"))


class StageStore:
    """Typed rows of accepted submissions, partitioned by submission, awaiting publication.

    A submission taken off the stage keeps its folder with one row without a
    sheet in it, which readers skip.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/")

    def write(self, staged: DataFrame) -> None:
        """Replace the staged rows of every submission present in ``staged``.

        Rows are clustered by submission first, so each submission's folder
        gets one file rather than one per input task.
        """
        replace_folders(staged.select(*STAGED_FIELDS).repartition("submission_id"), self.path, "submission_id")

    def read(self, submission_id: int | None = None) -> DataFrame:
        """The staged rows, of one submission if given: then no other folder is even listed."""
        path = self.path if submission_id is None else f"{self.path}/{folder_name('submission_id', submission_id)}"
        if not exists(self.spark, path):
            return _empty(self.spark, STAGED)
        files = self.spark.read.schema(STAGED).option("basePath", self.path).parquet(path)
        return files.where(F.col("sheet_index").isNotNull())

    def withdraw(self, submissions: DataFrame) -> None:
        """Take the rows of these submissions (``submission_id``) off the stage; those not staged don't matter."""
        staged = self.read().join(submissions, "submission_id", "left_semi").select("submission_id").distinct()
        staged = saved(staged, "withdrawn")
        if not staged.isEmpty():
            blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.read().schema if f.name != "submission_id"]
            self.write(staged.select("submission_id", *blank))


STAGED_FIELDS = [
    "sheet_name", "sheet_index", "row_num", "cod", "itens_periodo", "segmentos", "file_paths", "months",
    "labels", "submission_id",
]


class SnapshotTable:
    """A dimension table kept as numbered, immutable snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _snapshots(self) -> list[int]:
        done = []
        for name in list_names(self.spark, self.root):
            if name.startswith("snapshot=") and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def create(self) -> "SnapshotTable":
        if not self._snapshots():
            self.write(_empty(self.spark, self.schema))
        return self

    def read(self) -> DataFrame:
        snaps = self._snapshots()
        if not snaps:
            return _empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshot={snaps[-1]:06d}")

    def write(self, df: DataFrame) -> None:
        """Write a new snapshot next to the current one."""
        snaps = self._snapshots()
        n = (snaps[-1] + 1) if snaps else 1
        cols = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.root}/snapshot={n:06d}")


class RawArchive:
    """Every sheet row of readable workbooks, as text, appended per team."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        """Append rows under their team's folder, clustered by submission so a busy team spans many tasks."""
        cols = ["submission_id", "sheet", "row_num", "headers", "cells", "team_id"]
        rows.select(*cols).repartition("team_id", "submission_id").write.mode("append").partitionBy("team_id").parquet(self.path)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return _empty(self.spark, RAW_ARCHIVE)
        return self.spark.read.schema(RAW_ARCHIVE).parquet(self.path)


class TeamExport:
    """Per-team export folders of an analytics store; exporting a team replaces only its folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/")

    def export(self, rows: DataFrame) -> None:
        """Replace the folders of the teams present in ``rows``; other teams' folders stay."""
        _dynamic_overwrite(rows.repartition("team_id", "submission_id"), self.path, "team_id")

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return _empty(self.spark, RAW_ARCHIVE)
        return self.spark.read.schema(RAW_ARCHIVE).parquet(self.path)


class AnalyticsStore:
    """A folder of named Parquet tables, read whole by name with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str] | None = None):
        from ledgerline.sources.tables import SCHEMAS

        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(SCHEMAS if schemas is None else schemas)

    def table(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}.parquet"
        if not exists(self.spark, path):
            path = f"{self.root}/{name}"
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(path)
