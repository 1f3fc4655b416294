"""Data-quality checks of submitted workbooks and the verdict per submission.

Each check returns a DataFrame of every failure, keyed by submission, instead
of stopping at the first one; ``issues`` stacks them in one shape and
``submission_verdict`` reduces them to one outcome per submission with a
partial-aggregation ``min`` over a precedence key, so a bad workbook never
fails the batch and no submission's issues are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.layout import readable, sheet_layouts, unsupported_files
from ledgerline.operators.rows import data_rows, month_cells, out_of_range
from ledgerline.sources.tables import Batch

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# So many amounts below 10 billion, in ten-thousandths, add up to less than 2^63.
MOST_SHORT_ROWS = 90_000

ISSUE_COLUMNS = {
    "sheet_name": "string", "sheet_index": "int", "row_num": "int", "position": "int",
    "field": "string", "label": "string", "actual": "string", "detail": "string",
}


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def check_keys(batch: Batch) -> DataFrame:
    """One row per failing key field: ``Cod`` not an integer, ``Segmentos`` not a segment."""
    rows = data_rows(batch)
    failures = F.array_compact(
        F.array(
            F.when(
                F.col("cod").isNull(),
                F.struct(F.lit("Cod").alias("field"), F.col("cod_pos").alias("position"), F.col("cod_raw").alias("actual")),
            ),
            F.when(
                ~F.col("segment_ok"),
                F.struct(F.lit("Segmentos").alias("field"), F.col("seg_pos").alias("position"), F.col("seg_raw").alias("actual")),
            ),
        )
    )
    return rows.where(F.col("cod").isNull() | ~F.col("segment_ok")).select(
        "submission_id", "sheet_name", "sheet_index", "row_num", F.inline(failures)
    )


def check_amounts(batch: Batch) -> DataFrame:
    """One row per non-blank month cell that is not a finite decimal number."""
    return month_cells(batch, "position", "label", "raw", "value").where(F.col("value").isNull()).select(
        "submission_id", "sheet_name", "sheet_index", "row_num", "position", "label", F.col("raw").alias("actual")
    )


def check_required_sheets(batch: Batch) -> DataFrame:
    """Per readable workbook, the required sheets it lacks, in the required order."""
    spec = batch.spec
    present = batch.workbook_sheets.groupBy("submission_id").agg(F.collect_set("sheet_name").alias("present"))
    required = F.array(*[F.lit(s) for s in spec.required_sheets])
    ordered = F.transform(required, lambda s, i: F.struct(s.alias("sheet_name"), (i + 1).alias("sheet_order")))
    subs = readable(batch).select("submission_id").join(present, "submission_id", "left")
    have = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    missing = F.filter(ordered, lambda x: ~F.array_contains(have, x["sheet_name"]))
    return subs.select("submission_id", F.inline(missing)).select(
        "submission_id", "sheet_name", F.col("sheet_order").cast("int")
    )


def check_month_columns(batch: Batch) -> DataFrame:
    """No month column at all, month headers naming no month, and repeated months."""
    layouts = sheet_layouts(batch)
    headers = layouts.select("submission_id", "sheet_index", F.inline("months"))
    unknown = headers.where(F.col("month_date").isNull()).select(
        "submission_id", F.lit("unknown_month").alias("kind"), "sheet_index", "position", "label"
    )
    repeated = headers.where(F.col("repeated")).select(
        "submission_id", F.lit("repeated_month").alias("kind"), "sheet_index", "position", "label"
    )
    with_months = layouts.where(F.size("months") > 0).select("submission_id")
    none = (
        readable(batch)
        .select("submission_id")
        .join(with_months, "submission_id", "left_anti")
        .select(
            "submission_id", F.lit("no_months").alias("kind"),
            _null("int").alias("sheet_index"), _null("int").alias("position"), _null("string").alias("label"),
        )
    )
    return none.unionByName(unknown).unionByName(repeated)


def _unknown_teams(batch: Batch) -> DataFrame:
    subs = readable(batch).select("submission_id", "team_id")
    return subs.join(batch.team_ids.select(F.col("id").alias("team_id")), "team_id", "left_anti").select("submission_id")


def check_constraints(batch: Batch) -> DataFrame:
    """Values the ledger cannot store, and teams that do not exist, before anything is written."""
    columns = ["submission_id", "rule", "sheet_index", "row_num", "position"]
    out = _row_issues(batch).where(F.col("rule").isin("cod_range", "value_range")).select(*columns)
    if batch.check_teams and batch.teams is not None:
        nowhere = [_null("int").alias(c) for c in columns[2:]]
        out = _unknown_teams(batch).select("submission_id", F.lit("unknown_team").alias("rule"), *nowhere).unionAll(out)
    return out


def row_stats(batch: Batch) -> DataFrame:
    """Per submission with data rows: valid rows, invalid rows, out-of-range cells, and whether its sums fit 64 bits."""

    def build():
        stats = data_rows(batch).groupBy("submission_id").agg(
            F.count_if(~F.col("invalid")).alias("valid_count"),
            F.count_if("invalid").alias("invalid_count"),
            F.sum("too_large").alias("too_large"),
            (F.every("short") & (F.count(F.lit(1)) <= MOST_SHORT_ROWS)).alias("short"),
        )
        return batch.shared(stats, "row-stats")

    return batch.memo("row_stats", build)


def ingest_counts(batch: Batch) -> DataFrame:
    """Per readable workbook, data rows passing and failing the row checks."""
    return (
        readable(batch)
        .select("submission_id")
        .join(row_stats(batch), "submission_id", "left")
        .select(
            "submission_id",
            F.coalesce("valid_count", F.lit(0)).cast("bigint").alias("valid_count"),
            F.coalesce("invalid_count", F.lit(0)).cast("bigint").alias("invalid_count"),
        )
    )


def balance_eligible(batch: Batch) -> DataFrame:
    """Readable submissions with no key, amount or value-range issue: the ones reconciled."""

    def build():
        bad = row_stats(batch).where((F.col("invalid_count") > 0) | (F.col("too_large") > 0)).select("submission_id")
        return readable(batch).select("submission_id").join(bad, "submission_id", "left_anti")

    return batch.memo("balance_eligible", build)


def _row_issues(batch: Batch) -> DataFrame:
    """Every bad key, bad amount and value beyond the ledger's range, from one pass over the rows."""
    shape = {"rule": "string", "ord": "array<int>", **{c: ISSUE_COLUMNS[c] for c in ("position", "field", "label", "actual", "detail")}}

    def issue(rule: str, ord_: list, **values: Column) -> Column:
        known = {"rule": F.lit(rule), "ord": F.array(*[F.lit(o) if isinstance(o, int) else o for o in ord_]), **values}
        return F.struct(*[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in shape.items()])

    at = [F.col("sheet_index"), F.col("row_num")]
    cod, limit = F.col("cod"), batch.spec.value_limit
    keys = F.array_compact(F.array(
        F.when(cod.isNull(), issue("invalid_key", [2, *at, 0, 0], position=F.col("cod_pos"), field=F.lit("Cod"), actual=F.col("cod_raw"))),
        F.when(~F.col("segment_ok"), issue("invalid_key", [2, *at, 1, 0], position=F.col("seg_pos"), field=F.lit("Segmentos"), actual=F.col("seg_raw"))),
        F.when((cod < SMALLINT_MIN) | (cod > SMALLINT_MAX), issue("cod_range", [6, 1, *at, -1], field=F.lit("Cod"), actual=F.col("cod_raw"))),
    ))

    def amounts(rule: str, bad, order) -> Column:
        return F.transform(
            F.filter("months", bad),
            lambda m: issue(rule, order(m["position"]), position=m["position"], field=F.lit("month"), label=m["label"], actual=m["raw"]),
        )

    # A sheet without headers has no month list at all; its rows still have key issues.
    found = F.flatten(F.array_compact(F.array(
        keys,
        amounts("invalid_amount", lambda m: m["value"].isNull(), lambda p: [2, *at, 2, p]),
        amounts("value_range", lambda m: out_of_range(m["value"], limit), lambda p: [6, 2, *at, p]),
    )))
    rows = data_rows(batch).where(F.col("invalid") | (F.col("too_large") > 0) | (cod < SMALLINT_MIN) | (cod > SMALLINT_MAX))
    return rows.select("submission_id", "sheet_name", "sheet_index", "row_num", F.inline(found))


def _as_issues(df: DataFrame, rule: Column, order: list[Column | int], **cols: Column) -> DataFrame:
    """A check's rows in the shape of issues, with the precedence key ``ord``."""
    values = {c: cols.get(c, F.col(c) if c in df.columns else F.lit(None)) for c in ISSUE_COLUMNS}
    key = F.array(*[F.coalesce((F.lit(o) if isinstance(o, int) else o).cast("int"), F.lit(-1)) for o in order])
    return df.select(
        "submission_id", rule.alias("rule"), *[values[c].cast(t).alias(c) for c, t in ISSUE_COLUMNS.items()], key.alias("ord")
    )


def issues(batch: Batch) -> DataFrame:
    """Every issue of every check, one shape, with the verdict precedence key ``ord``.

    Precedence: unreadable or unsupported file; row issues by sheet, row,
    then Cod, Segmentos and month cells left to right; imbalance; missing
    sheets; month-column issues (no months first); an unknown team; values
    beyond the ledger's range. The typed rows are read twice: for the row
    issues and for the balance. ``context`` repeats the issue's location and
    text as JSON, for display.
    """

    def build():
        from ledgerline.operators.reconcile import reconcile_balance

        parts = [
            _as_issues(unsupported_files(batch), F.col("rule"), [1, 0, 0, 0, 0]),
            _row_issues(batch),
            _as_issues(
                reconcile_balance(batch),
                F.lit("imbalance"),
                [3, 0, 0, 0, 0],
                sheet_name=F.lit("RESULTADO"),
                label=F.col("month"),
                actual=F.col("diff").cast("string"),
                detail=F.concat_ws(" ", F.col("cod").cast("string"), F.col("segmentos")),
            ),
            _as_issues(check_required_sheets(batch), F.lit("missing_sheet"), [4, F.col("sheet_order"), 0, 0, 0]),
            _as_issues(
                check_month_columns(batch),
                F.col("kind"),
                [5, F.when(F.col("kind") == "no_months", 0).otherwise(1), F.col("sheet_index"), F.col("position"), 0],
            ),
        ]
        if batch.check_teams and batch.teams is not None:
            parts.append(_as_issues(_unknown_teams(batch), F.lit("unknown_team"), [6, 0, 0, 0, 0]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.withColumn("context", F.to_json(F.struct(*ISSUE_COLUMNS)))

    return batch.memo("issues", build)


def submission_verdict(batch: Batch) -> DataFrame:
    """Accept or reject each submission whole, naming its first issue by precedence."""

    def build():
        first = issues(batch).groupBy("submission_id").agg(
            F.count(F.lit(1)).alias("issue_count"),
            F.min(F.struct("ord", "rule")).alias("first"),
        )
        joined = batch.submissions.select("submission_id").join(first, "submission_id", "left")
        accepted = F.col("issue_count").isNull()
        verdicts = joined.select(
            "submission_id",
            accepted.alias("accepted"),
            F.col("first.rule").alias("first_rule"),
            F.when(~accepted, F.lit("critical")).alias("severity"),
            F.coalesce("issue_count", F.lit(0)).cast("bigint").alias("issue_count"),
        )
        return batch.shared(verdicts, "verdicts")

    return batch.memo("submission_verdict", build)
