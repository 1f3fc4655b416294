"""Judge workbook files continuously as they land in a folder.

A ``binaryFile`` stream source lists new files; each micro-batch is validated
as a batch of its own (a file is one submission and arrives whole, so no
state crosses micro-batches). ``foreachBatch`` writes each micro-batch's
issues and verdicts into a partition named after the batch id with dynamic
partition overwrite, so a replayed micro-batch replaces its own output and
never doubles it. Files already judged with the same path and content are
skipped by an anti-join against earlier verdicts, which keeps the stream's
state in the output table rather than in the state store. Verdicts lie in
buckets by path, and a micro-batch reads only those of the paths that arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.files import FILE_VERDICT_COLUMNS, validate_workbook_files
from ledgerline.sources.fs import exists, fs_path
from ledgerline.sources.tables import WORKBOOK_FILES
from ledgerline.sources.workbooks import is_workbook_name

# Columns of Spark's binary-file source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
VERDICTS = "verdicts"
ISSUES = "issues"
VERDICT_TABLE = (
    "path string, accepted boolean, first_rule string, issue_count bigint, valid_count bigint, invalid_count bigint, "
    "content_sha256 string, bucket int, batch_id int"
)
BUCKETS = 64


def _qualified(spark: SparkSession, path: str) -> str:
    fs, p = fs_path(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def _judge(spark: SparkSession, out_root: str):
    def run(batch_df: DataFrame, batch_id: int) -> None:
        files = (
            batch_df.select("path", "modification_time", "length", "content")
            .where(is_workbook_name(F.col("path")))
            .withColumn("content_sha256", F.sha2(F.col("content"), 256))
        )
        # A path that arrives with several contents at once counts as its latest version.
        latest = F.max_by(F.struct(*files.columns), F.struct("modification_time", "content_sha256")).alias("file")
        files = files.groupBy("path").agg(latest).select("file.*")
        verdict_path = f"{out_root}/{VERDICTS}"
        if exists(spark, verdict_path):
            arrived = [r["bucket"] for r in files.select(_bucket()).distinct().collect()]
            seen = judged(spark, out_root).where(F.col("bucket").isin(arrived) & (F.col("batch_id") < batch_id))
            files = files.join(seen.select("path", "content_sha256"), ["path", "content_sha256"], "left_anti")
        run_root = f"{out_root}/_runs/batch={batch_id}"
        files.write.mode("overwrite").parquet(f"{run_root}/files")
        files = spark.read.parquet(f"{run_root}/files")
        verdicts = validate_workbook_files(spark, files, run_root)
        shas = files.select("path", "content_sha256")
        _write_partition(spark.read.parquet(f"{run_root}/issues"), batch_id, f"{out_root}/{ISSUES}")
        _write_partition(verdicts.join(shas, "path", "inner").withColumn("bucket", _bucket()), batch_id, verdict_path, "bucket")

    return run


def _bucket():
    return F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int").alias("bucket")


def judged(spark: SparkSession, out_root: str) -> DataFrame:
    """Every verdict so far; none before the first workbook arrived."""
    path = f"{out_root}/{VERDICTS}"
    return spark.read.schema(VERDICT_TABLE).parquet(path) if exists(spark, path) else spark.createDataFrame([], VERDICT_TABLE)


def _write_partition(df: DataFrame, batch_id: int, path: str, *within: str) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*within, "batch_id").parquet(path)


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``.xlsx`` files arriving under a folder; paths relative to it."""
    root = _qualified(spark, landing)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select(
        F.expr(f"substring(path, {len(root) + 2})").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def listing_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a binary-file listing table that an upstream job appends to.

    ``table`` is a folder of Parquet files, or a single Parquet file.
    """
    reader = spark.readStream.schema(WORKBOOK_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, p = fs_path(spark, table)
    if fs.isFile(p):
        return reader.option("pathGlobFilter", str(p.getName())).parquet(str(p.getParent()))
    return reader.parquet(table)


def start_file_validation(
    spark: SparkSession,
    files: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Start judging a stream of files; with ``available_now`` it drains what has arrived and stops.

    ``files`` is a streaming listing (``landing_stream`` or ``listing_stream``).
    Output: ``<out_root>/verdicts`` and ``<out_root>/issues``, partitioned by
    micro-batch id. ``checkpoint`` holds the source's record of what was read,
    so a restart resumes after the last committed micro-batch.
    """
    writer = files.writeStream.foreachBatch(_judge(spark, out_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def file_verdicts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current verdict per path: the latest micro-batch that judged it."""
    v = judged(spark, out_root)
    latest = v.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return v.join(latest, ["path", "batch_id"], "left_semi").select(*FILE_VERDICT_COLUMNS)
