"""Seed files: JSON arrays of teams and users, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import unicode_trim
from ledgerline.spec import DEFAULT_ROLE

TEAM_SEED = "id smallint, name string, file_paths string"
USER_SEED = "id string, email string, name string, team_id smallint, role string"


def read_team_seed(spark: SparkSession, path: str) -> DataFrame:
    """Teams from a JSON array file (or folder of them); the folder column is dropped."""
    return spark.read.schema(TEAM_SEED).option("multiLine", True).json(path).select("id", "name")


def read_user_seed(spark: SparkSession, path: str) -> DataFrame:
    """Users from a JSON array file; a missing or empty role becomes the default role."""
    users = spark.read.schema(USER_SEED).option("multiLine", True).json(path)
    role = unicode_trim(F.col("role"))
    return users.select(
        "id", "email", "name", "team_id",
        F.when(F.coalesce(role, F.lit("")) == "", F.lit(DEFAULT_ROLE)).otherwise(F.col("role")).alias("role"),
    )
