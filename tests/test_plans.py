"""Physical plans: pushdown, pruning, broadcasts and no Python outside the workbook decoder."""

from __future__ import annotations

from builders import CORRECTED, KEY_HEADERS, BatchBuilder, golden_sheets
from ledgerline.operators import browse, checks, publish, reconcile, rows
from ledgerline.sources.tables import Batch, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_filter_reaches_the_scan(spark, data_dir):
    ledger = read_table(spark, str(data_dir / "sf0.001"), "ledger")
    plan = _plan(browse.filter_ledger(ledger, "Varejo Região Norte", 2))
    assert "PushedFilters: [IsNotNull(team_name), IsNotNull(version), EqualTo(team_name,Varejo Região Norte)" in plan


def test_validation_runs_in_the_jvm(spark, data_dir):
    batch = Batch.from_folder(spark, str(data_dir / "sf0.001"))
    for df in (checks.submission_verdict(batch), publish.melt_to_ledger(batch)):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_team_lookup_is_a_broadcast(spark, data_dir):
    batch = Batch.from_folder(spark, str(data_dir / "sf0.001"))
    assert "BroadcastHashJoin" in _plan(publish.attach_team(batch))


def test_latest_snapshot_does_not_window_over_the_ledger(spark, data_dir):
    ledger = read_table(spark, str(data_dir / "sf0.001"), "ledger")
    plan = _plan(browse.latest_snapshot(ledger))
    assert "Window" not in plan and "HashAggregate" in plan


def test_balance_sums_shuffle_rows_not_cells(spark):
    batch = BatchBuilder().submission(1, 0, golden_sheets()).batch(spark)
    plan = _plan(reconcile.pivot_sheets(batch))
    assert "Exchange" not in plan[: plan.index("Generate inline")]


def test_rows_meet_their_layouts_without_a_sort(spark):
    batch = BatchBuilder().submission(1, 0, golden_sheets()).batch(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(rows.data_rows(batch))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin [submission_id" in plan[: plan.index("Exchange")] and "Sort [" not in plan[: plan.index("Exchange")]


def test_saved_batches_are_judged_once(spark):
    batch = BatchBuilder().submission(1, 0, golden_sheets()).batch(spark, save_rows=True)
    assert "Exchange" not in _plan(checks.submission_verdict(batch))


def test_long_and_short_amounts_balance_exactly(spark):
    def sheets(result, accounting, notional):
        row = lambda text: ["1001", "Linha", "Select", None, text]
        amounts = zip(("RESULTADO", "CONTABIL", "FICTICIO"), (result, accounting, notional))
        return [(name, [*KEY_HEADERS, "Jan/25"], [row(text)]) for name, text in amounts]

    builder = BatchBuilder().submission(1, 0, sheets("9999999999.9999", "9999999999.9898", ""))
    builder.submission(2, 0, sheets("9999999999.9999", "9999999999.9899", None))
    builder.submission(3, 0, sheets("0.0100000001", "0", "0")).submission(4, 0, sheets("1e20", " 1e20", "-0.02"))
    batch = builder.batch(spark)
    found = {r.submission_id: str(r["diff"]) for r in reconcile.reconcile_balance(batch).collect()}
    assert found == {1: "0.0101000000", 3: "0.0100000001", 4: "0.0200000000"}
    assert "cast(rint(" in _plan(reconcile.pivot_sheets(batch)).lower()


def test_ledger_rows_are_counted_once(spark, data_dir):
    counts = publish.cell_counts(Batch.from_folder(spark, str(data_dir / "sf0.001"), save_rows=True))
    assert "Generate" not in _plan(counts)


def test_melted_rows_read_only_the_fields_they_show(spark, data_dir):
    batch = Batch.from_folder(spark, str(data_dir / "sf0.001"))
    for df in (rows.unpivot_months(batch), rows.drop_zero_cells(batch)):
        assert "array<decimal" not in _plan(df)


def test_balance_sums_keep_one_decimal_a_sheet(spark):
    plan = _plan(reconcile.pivot_sheets(BatchBuilder().submission(1, 0, golden_sheets(CORRECTED)).batch(spark)))
    sums = next(line for line in plan.splitlines() if "HashAggregate" in line and "partial_sum(CASE" in line)
    assert sums.count("partial_sum(") == 9
