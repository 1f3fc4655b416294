"""File-system helpers through Hadoop's FileSystem, so paths work on any store Spark reads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its text in one step; False if it exists already.

    Of several processes that try at once, one succeeds. The text is written
    to a hidden file first, which then takes the name unless it is taken: by a
    hard link on local and mounted file systems, by a rename elsewhere, which
    HDFS refuses if the name exists.
    """
    fs, target = fs_path(spark, path)
    draft = f".{target.getName()}-{uuid.uuid4().hex}"
    if fs.getUri().getScheme() == "file":
        name = target.toUri().getPath()
        hidden = os.path.join(os.path.dirname(name), draft)
        with open(hidden, "x", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(hidden, name)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(hidden)
    _, hidden = fs_path(spark, f"{path.rsplit('/', 1)[0]}/{draft}")
    out = fs.create(hidden, False)
    out.write(text.encode("utf-8"))
    out.close()
    if fs.rename(hidden, target):
        return True
    fs.delete(hidden, False)
    return False


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Stores and intermediate tables of a run go under it, never under a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step under the shared root and read it back.

    Later reads prune columns and push filters down, and a lost executor costs
    a re-read of the files instead of a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
