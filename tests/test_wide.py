"""Wide tables through the validation jobs, and the wide, long and stacked shapes."""

from __future__ import annotations

from builders import T0
from ledgerline.operators import checks, reconcile
from ledgerline.sources.tables import SUBMISSIONS, TEAMS, Batch
from ledgerline.sources.wide import month_columns, union_wide, unpivot_wide, wide_to_batch

COLUMNS = "submission_id long, sheet_name string, row_num int, Cod long, `Itens / Período` string, Segmentos string, File_Paths string, `Jan/25` double, `Fev/25` double"


def _wide(spark, ficticio):
    amounts = {"RESULTADO": (150.0, 75.0), "CONTABIL": (100.0, 50.0), "FICTICIO": ficticio, "SALDO_MEDIO": (1.0, 1.0), "SALDO_PONTA": (2.0, 2.0)}
    rows = []
    for sheet, (a, b) in amounts.items():
        rows.append((1, sheet, 2, 1001, "x", "Select", None, a, None))
        rows.append((1, sheet, 3, 1002, "y", "MEI", "p", b, 0.0))
    return spark.createDataFrame(rows, COLUMNS)


def test_wide_tables_are_validated_like_workbooks(spark):
    for ficticio, accepted in (((50.0, 25.0), True), ((40.0, 25.0), False)):
        sheets, rows = wide_to_batch(_wide(spark, ficticio))
        batch = Batch(
            spark,
            spark.createDataFrame([(1, 0, "extract.xlsx", "u1", T0)], SUBMISSIONS),
            sheets,
            rows,
            teams=spark.createDataFrame([(0, "Equipe 0", None)], TEAMS),
        )
        verdict = checks.submission_verdict(batch).collect()[0]
        assert verdict.accepted is accepted
        if not accepted:
            assert [(r.cod, r.month, float(r.diff)) for r in reconcile.reconcile_balance(batch).collect()] == [(1001, "Jan/25", 10.0)]
    assert [r.sheet_index for r in sheets.orderBy("sheet_index").collect()] == [1, 2, 3, 4, 5]


def test_long_stacked_and_column_shapes(spark):
    a = spark.createDataFrame([(1, None, 2.0)], "cod int, `Jan/25` double, `Fev/25` double")
    b = spark.createDataFrame([(2, 5.0)], "cod int, `Mar/25` double")
    stacked = union_wide([a, b])
    assert stacked.columns == ["cod", "Jan/25", "Fev/25", "Mar/25"]
    long = unpivot_wide(stacked, ["cod"])
    got = sorted((r.cod, r.month, r.value) for r in long.collect())
    assert got == [(1, "Fev/25", 2.0), (1, "Jan/25", 0.0), (1, "Mar/25", 0.0), (2, "Fev/25", 0.0), (2, "Jan/25", 0.0), (2, "Mar/25", 5.0)]
    m = spark.createDataFrame([(1, {"Jan/25": 1.0, "Fev/25": 0.0})], "row int, month_values map<string,double>")
    assert [tuple(r) for r in month_columns(m, "month_values", ["Jan/25", "Fev/25"]).collect()] == [(1, 1.0, 0.0)]
