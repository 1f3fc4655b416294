"""Create the teams, users and ledger stores and upsert seed rows into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.stores import LedgerStore, SnapshotTable
from ledgerline.sources.tables import USERS

TEAMS_STORE = "id smallint, name string, updated_at timestamp"


def upsert_by_id(current: DataFrame, seed: DataFrame, columns: list[str]) -> DataFrame:
    """Insert seed rows, or on an id conflict take the seed's ``columns``; ``updated_at`` is left alone.

    Of several seed rows with one id, the last counts.
    """
    last = F.max_by(F.struct(*columns), "_place").alias("_new")
    incoming = seed.withColumn("_place", F.monotonically_increasing_id()).groupBy("id").agg(last)
    incoming = incoming.select("id", *[F.col(f"_new.{c}").alias(f"_new_{c}") for c in columns], F.lit(True).alias("_seeded"))
    merged = current.withColumn("_stored", F.lit(True)).join(incoming, "id", "full")
    seeded = F.col("_seeded").isNotNull()
    return merged.select(
        "id",
        *[F.when(seeded, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        F.when(F.col("_stored").isNull(), F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def load_seed(spark: SparkSession, root: str, teams: DataFrame, users: DataFrame | None = None):
    """Create the three stores under ``root`` if absent and upsert the seeds; loading twice changes nothing.

    Returns ``(teams_table, users_table, ledger_store)``.
    """
    teams_table = SnapshotTable(spark, f"{root}/teams", TEAMS_STORE).create()
    users_table = SnapshotTable(spark, f"{root}/users", USERS).create()
    ledger = LedgerStore(spark, f"{root}/ledger").create()
    teams_table.write(upsert_by_id(teams_table.read(), teams.select("id", "name"), ["name"]))
    if users is not None:
        cols = ["email", "name", "team_id", "role"]
        users_table.write(upsert_by_id(users_table.read(), users.select("id", *cols), cols))
    return teams_table, users_table, ledger
