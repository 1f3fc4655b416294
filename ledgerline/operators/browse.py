"""Reading the ledger: filters, version lists, counts, snapshots and pages.

All functions take a ledger DataFrame. On a store partitioned by
``(team_name, version)`` the team and version filters prune directories;
aggregations are partial on the map side, so a team holding a large share of
the ledger costs one task per input split, not one task for the team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.brazil import br_date, br_number, version_label
from ledgerline.functions.numbers import LEDGER_DECIMAL
from ledgerline.sources.tables import LEDGER_COLUMNS
from ledgerline.spec import BROWSE_PAGE_SIZE, DEFAULT_LIMIT, REQUIRED_SHEETS

#: Rows that a search for a page leaves to be sorted: to narrow them further would cost more than it saves.
SORTED_ROWS = 10_000


def page_order() -> list:
    """Browse order; the later keys make it total so pages never overlap."""
    return [
        F.col("dat_ref").desc_nulls_first(), F.col("cod"), F.col("team_name"), F.col("version"), F.col("sheet_name"),
        F.col("segmentos"), F.col("itens_periodo"), F.col("file_paths"), F.col("value"), F.col("updated_at").asc_nulls_last(),
    ]


def filter_ledger(ledger: DataFrame, team_name: str | None = None, version: int | None = None) -> DataFrame:
    """Rows of one team name and, optionally, one version; empty or None means no filter."""
    out = ledger
    if team_name:
        out = out.where(F.col("team_name") == F.lit(team_name))
    if version is not None:
        out = out.where(F.col("version") == F.lit(version))
    return out.select(*LEDGER_COLUMNS)


def filter_sheet(rows: DataFrame, sheet_name: str) -> DataFrame:
    """Rows of one sheet; applies to ledger and staged rows alike."""
    return rows.where(F.col("sheet_name") == F.lit(sheet_name))


def list_teams(teams: DataFrame) -> DataFrame:
    """Teams that can be chosen: id and name both present, as stored."""
    return teams.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select("id", "name")


def version_history(ledger: DataFrame) -> DataFrame:
    """Per team name and version: the last update time and the row count."""
    return ledger.groupBy("team_name", "version").agg(
        F.max("updated_at").alias("last_updated"), F.count(F.lit(1)).alias("row_count")
    ).select("team_name", F.col("version").cast("smallint"), "last_updated", "row_count")


def format_version_labels(ledger: DataFrame) -> DataFrame:
    """Version picker labels, e.g. ``Version 2 - 01/02/2025, 13:04:05``."""
    return version_history(ledger).select(
        "team_name", "version", version_label(F.col("version"), F.col("last_updated")).alias("label")
    )


def ledger_count(ledger: DataFrame, page_size: int = BROWSE_PAGE_SIZE) -> DataFrame:
    """Row totals per team name and version, and per team name over all versions, with pages."""
    per_version = ledger.groupBy("team_name", "version").agg(F.count(F.lit(1)).alias("total"))
    per_team = per_version.groupBy("team_name").agg(F.sum("total").alias("total")).select(
        "team_name", F.lit(None).cast("smallint").alias("version"), "total"
    )
    both = per_version.select("team_name", F.col("version").cast("smallint"), "total").unionByName(per_team)
    return both.select(
        "team_name", "version", F.col("total").cast("bigint"),
        F.ceil(F.col("total") / F.lit(page_size)).cast("bigint").alias("pages"),
    )


def latest_versions(ledger: DataFrame) -> DataFrame:
    """Highest version per team name (one row per name)."""
    return ledger.groupBy("team_name").agg(F.max("version").alias("version"))


def latest_snapshot(ledger: DataFrame) -> DataFrame:
    """All rows of each team name's highest version; older versions never fill gaps."""
    return ledger.join(latest_versions(ledger), ["team_name", "version"], "left_semi").select(*LEDGER_COLUMNS)


def _from_group_of(rows: DataFrame, position: int) -> tuple[DataFrame, int]:
    """The rows from some way before ``position`` on in browse order, and how many lie before those.

    Counts per value of the first key show which value the position falls in;
    the rows of that value are counted by the next key, until few are left.
    """
    keys = [-F.unix_date("dat_ref"), *(F.col(c) for c in ("cod", "team_name", "version", "sheet_name", "segmentos"))]
    group, before, first = rows, 0, []
    for key in keys:
        # One row per value of one key, so the running total needs no partitions.
        counts = group.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("upto", F.sum("n").over(Window.orderBy("key")))
        hit = counts.where(F.col("upto") >= position - before).orderBy("upto").first()
        if hit is None:
            return rows.limit(0), before
        before += hit["upto"] - hit["n"]
        first.append(F.lit(hit["key"]).cast(counts.schema["key"].dataType))
        if hit["n"] <= SORTED_ROWS:
            break
        group = group.where(key.eqNullSafe(first[-1]))
    return rows.where(F.struct(*keys[: len(first)]) >= F.struct(*first)), before


def ledger_page(
    ledger: DataFrame,
    team_name: str | None = None,
    version: int | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """One page of the ledger in the browse order, of one team name or version if given.

    ``position`` is the 1-based place in the full order. A page further in is
    found by counting, so that tasks only ever hold and sort about as many
    rows as the page has, wherever it lies.
    """
    rows, before = filter_ledger(ledger, team_name, version), 0
    if offset + limit > SORTED_ROWS:
        rows, before = _from_group_of(rows, offset + 1)
    top = rows.orderBy(*page_order()).limit(offset + limit - before)
    placed = top.withColumn("position", (F.row_number().over(Window.orderBy(*page_order())) + before).cast("bigint"))
    return placed.where(F.col("position") > offset).select("position", *LEDGER_COLUMNS)


def team_version_catalog(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per listed team: number of versions under its name, the latest, and its update time."""
    history = version_history(ledger)
    per_team = history.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("latest_version"),
        F.max_by("last_updated", "version").alias("last_updated"),
    )
    return list_teams(teams).join(per_team, F.col("name") == F.col("team_name"), "left").select(
        "id", "name",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        F.col("latest_version").cast("smallint"),
        "last_updated",
    )


def consolidated_figures(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """The latest figures of all current teams in one statement: per account, segment and month, the five sheets.

    Versions under a name that no team has now are left out, so a renamed team
    counts once; so do teams that share a name. The first step sums within a
    team name, which leaves the second few rows a group.
    """
    current = teams.select(F.col("name").alias("team_name")).distinct()
    rows = latest_snapshot(ledger.join(current, "team_name", "left_semi"))
    group = ["cod", "segmentos", "dat_ref"]
    zero = F.lit(0).cast(LEDGER_DECIMAL)
    sheets = {s.lower(): F.sum(F.when(F.col("sheet_name") == s, F.col("value")).otherwise(zero)) for s in REQUIRED_SHEETS}
    per_team = rows.groupBy(*group, "team_name").agg(*[total.alias(c) for c, total in sheets.items()])
    return per_team.groupBy(*group).agg(F.count("*").alias("team_count"), *[F.sum(c).alias(c) for c in sheets])


CELL_KEY = ("sheet_name", "cod", "segmentos", "itens_periodo", "file_paths", "dat_ref")


def latest_month_totals(ledger: DataFrame) -> DataFrame:
    """Per team name, sheet and month of its latest version: the summed value and the row count."""
    return (
        latest_snapshot(ledger)
        .groupBy("team_name", "version", "sheet_name", "dat_ref")
        .agg(F.sum("value").cast("decimal(38,10)").alias("total"), F.count(F.lit(1)).alias("row_count"))
        .select("team_name", F.col("version").cast("smallint"), "sheet_name", "dat_ref", "total", "row_count")
    )


def version_changes(ledger: DataFrame) -> DataFrame:
    """Cells whose value differs between each team name's latest version and the one before it.

    Cells are keyed by sheet, account, segment, line label, path and month;
    repeated rows add up. ``change`` is ``added``, ``removed`` or ``changed``.
    Teams with a single version have nothing to compare. One grouped
    aggregation over the two versions, no join of ledger rows with ledger
    rows, so a team with many accounts spreads over many tasks.
    """
    versions = ledger.select("team_name", "version").distinct()
    latest = versions.groupBy("team_name").agg(F.max("version").alias("latest_version"))
    previous = (
        versions.join(latest, "team_name")
        .where(F.col("version") < F.col("latest_version"))
        .groupBy("team_name", "latest_version")
        .agg(F.max("version").alias("previous_version"))
    )
    pairs = previous.select(
        "team_name", "latest_version", "previous_version",
        F.explode(F.array("latest_version", "previous_version")).alias("version"),
    )
    rows = ledger.join(pairs, ["team_name", "version"], "inner")
    is_latest = F.col("version") == F.col("latest_version")
    sums = rows.groupBy("team_name", "previous_version", "latest_version", *CELL_KEY).agg(
        F.sum(F.when(~is_latest, F.col("value"))).cast("decimal(38,10)").alias("previous_value"),
        F.sum(F.when(is_latest, F.col("value"))).cast("decimal(38,10)").alias("latest_value"),
    )
    change = (
        F.when(F.col("previous_value").isNull(), F.lit("added"))
        .when(F.col("latest_value").isNull(), F.lit("removed"))
        .when(F.col("previous_value") != F.col("latest_value"), F.lit("changed"))
    )
    return sums.select(
        "team_name", *CELL_KEY,
        F.col("previous_version").cast("smallint"), F.col("latest_version").cast("smallint"),
        "previous_value", "latest_value", change.alias("change"),
    ).where(F.col("change").isNotNull())


DISPLAY_COLUMNS = ("Código", "Itens/Período", "Segmentos", "Caminho Arquivo", "Planilha", "Data Ref", "Valor", "Versão")


def _display_exprs() -> list:
    return [
        F.col("cod"), F.col("itens_periodo"), F.col("segmentos"), F.col("file_paths"), F.col("sheet_name"),
        br_date(F.col("dat_ref")), br_number(F.col("value")), F.col("version").cast("smallint"),
    ]


def display_view(rows: DataFrame) -> DataFrame:
    """Ledger rows as the browse table shows them: eight labelled columns, Brazilian dates and numbers."""
    return rows.select(*[c.alias(n) for c, n in zip(_display_exprs(), DISPLAY_COLUMNS)])


def browse_page(
    ledger: DataFrame, team_name: str, version: int | None = None, limit: int = BROWSE_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """One display page of a team's version (its latest when None), in the browse order, with its position."""
    if version is None:
        version = filter_ledger(ledger, team_name).agg(F.max("version")).first()[0]
    page = ledger_page(ledger, team_name, version, limit, offset)
    return page.select("position", *[c.alias(n) for c, n in zip(_display_exprs(), DISPLAY_COLUMNS)])
