"""Teams and users: field rules, id clean-up and last-one-wins upserts.

Upserts pick the winning change per id with ``max_by`` over the change
sequence, a grouped aggregation with map-side partials, rather than a window
sorted per id: an id that receives a large share of the changes costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITE_SPACE, clean_id, unicode_trim
from ledgerline.spec import DEFAULT_ROLE

_NOT_SPACE_OR_AT = r"[^@\t\n\x0B\f\r\x{85}\p{Z}]"
_LABEL = r"[^@.\t\n\x0B\f\r\x{85}\p{Z}]+"
EMAIL = f"^{_NOT_SPACE_OR_AT}+@{_LABEL}(?:\\.{_LABEL})*\\.\\p{{L}}{{2,}}$"


def clean_user_ids(user_records: DataFrame, logins: DataFrame) -> DataFrame:
    """Every distinct id text of registrations and sign-ins, with its cleaned form."""
    raw = user_records.select(F.col("id").alias("raw")).unionByName(logins.select(F.col("user_id").alias("raw")))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", clean_id(F.col("raw")).alias("clean"))


def check_users(user_records: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per user record and field rule it fails: id, email, name, team."""
    known = teams.select(F.col("id").alias("team_id"), F.lit(True).alias("team_known")).where("team_id IS NOT NULL")
    recs = user_records.join(known, "team_id", "left")
    uid = unicode_trim(F.col("id"))
    email = unicode_trim(F.col("email"))
    name = unicode_trim(F.col("name"))
    failed = F.array_compact(
        F.array(
            F.when(~F.coalesce(F.length(uid).between(1, 9), F.lit(False)), F.lit("id")),
            F.when(~F.coalesce(email.rlike(EMAIL), F.lit(False)), F.lit("email")),
            F.when(~F.coalesce(F.length(name) >= 2, F.lit(False)), F.lit("name")),
            F.when(F.col("team_known").isNull(), F.lit("team")),
        )
    )
    return recs.select("record_id", F.explode(failed).alias("rule"))


def upsert_users(user_records: DataFrame, teams: DataFrame, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply registrations and updates that pass the field rules; the highest ``record_id`` per id wins.

    Returns ``(users, quarantine)``: the new users snapshot (id, email, name,
    team_id, role) and the failing records with the rules they broke. A
    winning record replaces the whole user.
    """
    failures = check_users(user_records, teams)
    quarantine = user_records.join(
        failures.groupBy("record_id").agg(F.array_sort(F.collect_set("rule")).alias("rules")), "record_id", "inner"
    )
    passing = user_records.join(failures.select("record_id"), "record_id", "left_anti")
    role = unicode_trim(F.col("role"))
    prepared = passing.select(
        clean_id(F.col("id")).alias("id"),
        "record_id",
        F.struct(
            unicode_trim(F.col("email")).alias("email"),
            unicode_trim(F.col("name")).alias("name"),
            F.col("team_id"),
            F.when(F.coalesce(role, F.lit("")) == "", F.lit(DEFAULT_ROLE)).otherwise(role).alias("role"),
        ).alias("user"),
    )
    winners = prepared.groupBy("id").agg(F.max_by("user", "record_id").alias("user")).select("id", "user.*")
    if current is not None:
        kept = current.select("id", "email", "name", "team_id", "role").join(winners.select("id"), "id", "left_anti")
        winners = kept.unionByName(winners)
    return winners, quarantine


def users_by_team(users: DataFrame, team_id: int) -> DataFrame:
    """Users of one team."""
    return users.where(F.col("team_id") == F.lit(team_id)).select("id", "email", "name", "role")


def lookup_users(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Each sign-in id, cleaned, resolved to a stored user or to none."""
    found = users.select(
        F.col("id").alias("lookup_id"), "name", "email", "team_id", "role", F.lit(True).alias("hit")
    )
    return logins.select("login_id", clean_id(F.col("user_id")).alias("lookup_id")).join(
        found, "lookup_id", "left"
    ).select(
        "login_id", "lookup_id", F.coalesce("hit", F.lit(False)).alias("found"), "name", "email", "team_id", "role"
    )


def upsert_teams(teams: DataFrame, team_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply team inserts and renames; the valid change with the highest ``change_id`` per id wins.

    Exact repeats count once. A change whose name is null or blank is
    rejected. Names are stored as given. Returns ``(teams, rejected)``.
    """
    changes = team_changes.dropDuplicates()
    valid = F.coalesce(unicode_trim(F.col("name")) != "", F.lit(False))
    rejected = changes.where(~valid).select("change_id", "id", "name", "changed_at", F.lit("blank_name").alias("reason"))
    winners = changes.where(valid).groupBy("id").agg(F.max_by("name", "change_id").alias("new_name"))
    merged = teams.select("id", "name").join(winners, "id", "full")
    return merged.select("id", F.coalesce("new_name", "name").alias("name")), rejected
