"""What the planning team asks of the ledger across departments: who still owes what, and how totals moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import LEDGER_DECIMAL
from ledgerline.operators.browse import latest_snapshot
from ledgerline.sources.fs import saved
from ledgerline.spec import REQUIRED_SHEETS


def _current(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows under a name that a team has now."""
    return ledger.join(teams.select(F.col("name").alias("team_name")).distinct(), "team_name", "left_semi")


def missing_reports(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """The required sheets that each team's latest version lacks for a month that any team's latest version covers.

    The ledger stores no zeros, so a sheet that was all zero for a month
    counts as missing. A team that never published owes every sheet.
    """
    held = latest_snapshot(_current(teams, ledger)).groupBy("team_name", "version", "dat_ref").agg(
        F.collect_set("sheet_name").alias("sheets")
    )
    held = saved(held, "held-sheets")
    # Months on the calendar: a short list however large the ledger is.
    due = [F.lit(r["dat_ref"]) for r in held.select("dat_ref").distinct().collect()]
    owed = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"), F.explode(F.array(*due).cast("array<date>")).alias("dat_ref"))
    latest = held.groupBy("team_name").agg(F.max("version").cast("smallint").alias("latest_version"))
    missing = F.array_except(F.lit(list(REQUIRED_SHEETS)), F.coalesce("sheets", F.array().cast("array<string>")))
    rows = owed.join(latest, "team_name", "left").join(held.drop("version"), ["team_name", "dat_ref"], "left")
    return rows.select("team_id", "team_name", "dat_ref", "latest_version", missing.alias("missing_sheets")).where(F.size("missing_sheets") > 0)


def _next_month(ts) -> F.Column:
    """The first day of the month after a time, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.add_months(F.trunc(day, "MM"), 1)


def forecast_history(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bank-wide totals per sheet and month as they stood at the start of every month.

    On each ``as_of``, a team name counts with its highest version published
    by then. A version therefore stands from the month after its publication
    until that of a higher one, and its rows are summed once, before they are
    repeated for the months in between. Versions without a publish time are
    left out.
    """
    totals = _current(teams, ledger).groupBy("team_name", "version", "sheet_name", "dat_ref").agg(
        F.sum("value").alias("total"), F.max("updated_at").alias("updated_at")
    )
    totals = saved(totals, "version-totals")
    versions = totals.groupBy("team_name", "version").agg(_next_month(F.max("updated_at")).alias("start")).where("start IS NOT NULL")
    last = versions.agg(F.max("start")).first()[0]
    higher = Window.partitionBy("team_name").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    stands = versions.withColumn("end", F.coalesce(F.add_months(F.min("start").over(higher), -1), F.lit(last).cast("date")))
    months = F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    stands = stands.where(F.col("start") <= F.col("end")).select("team_name", "version", months)
    return totals.join(stands, ["team_name", "version"]).groupBy("as_of", "sheet_name", "dat_ref").agg(
        F.sum("total").cast(LEDGER_DECIMAL).alias("total"), F.count(F.lit(1)).alias("team_count")
    )
