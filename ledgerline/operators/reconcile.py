"""Balance rule: RESULTADO = CONTABIL + FICTICIO per account, segment and month.

The three sheets are summed side by side with one grouped aggregation over
the month cells (one shuffle of the rows by submission, no self-join). Amounts are exact decimals read from the cell text,
so a one-cent gap passes or fails the same way whatever the row order or
partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.brazil import brl
from ledgerline.functions.numbers import LEDGER_DECIMAL
from ledgerline.operators.checks import balance_eligible, row_stats
from ledgerline.operators.rows import data_rows
from ledgerline.sources.tables import Batch

GROUP = ["submission_id", "cod", "segmentos", "month"]

# Short amounts are added up in ten-thousandths.
UNITS = 10_000

# The ledger keeps ten decimals.
FRACTION = 10**10

LARGEST = "9999999999999999999999999999.9999999999"


def _parts(amount: Column) -> Column:
    """The sums of the whole parts and of the fractions, in units of the last decimal, which cannot overflow.

    They take far less memory for each group than sums of the ledger's decimals.
    """
    fraction = F.pmod(amount, F.lit(1).cast("decimal(1,0)")).cast("decimal(11,10)")
    return F.struct(F.sum(F.floor(amount)).alias("whole"), F.sum((fraction * F.lit(FRACTION)).cast("bigint")).alias("rest"))


def _total(plus: Column, *minus: Column) -> Column:
    """The exact total of ``plus`` less those of ``minus``, each from ``_parts``.

    A total that the ledger's decimal cannot hold stands at its end, so that no difference goes missing.
    """
    whole, rest = F.coalesce(plus["whole"], F.lit(0)), F.coalesce(plus["rest"], F.lit(0))
    for part in minus:
        whole, rest = whole - F.coalesce(part["whole"], F.lit(0)), rest - F.coalesce(part["rest"], F.lit(0))
    small = (rest.cast("decimal(19,0)") * F.lit(Decimal(1) / FRACTION)).cast(LEDGER_DECIMAL)
    # Spark keeps all ten decimals of a sum only while it has a digit to spare.
    spare = (whole.try_cast("decimal(37,10)") + small.cast("decimal(20,10)")).cast(LEDGER_DECIMAL)
    exact = F.coalesce(spare, F.try_add(whole.try_cast(LEDGER_DECIMAL), small).try_cast(LEDGER_DECIMAL))
    end = F.when(whole < 0, F.lit(f"-{LARGEST}")).otherwise(F.lit(LARGEST)).cast(LEDGER_DECIMAL)
    return F.coalesce(exact, end)


def pivot_sheets(batch: Batch) -> DataFrame:
    """Per eligible submission, account, segment and month label: the three sheet sums."""

    def build():
        # One row per submission, which tells how its amounts are added up.
        ids = row_stats(batch).select("submission_id", "short").join(balance_eligible(batch), "submission_id", "left_semi")
        rows = data_rows(batch).where(F.col("sheet_name").isin(*batch.spec.balance_sheets)).select(
            "submission_id", "cod", "segmentos", "sheet_name",
            F.col("months.label").alias("month"), F.col("months.value").alias("value"), F.col("months.amount").alias("amount"),
        )
        # Whole rows are dealt out by submission: they are much smaller than the sums of their cells,
        # and everything after works within a submission.
        dealt = rows.join(ids, "submission_id", "inner").withColumns({
            "value": F.when(F.col("short"), F.col("value")).otherwise(F.array().cast("array<double>")),
            "amount": F.when(F.col("short"), F.array().cast(f"array<{LEDGER_DECIMAL}>")).otherwise(F.col("amount")),
        }).repartition("submission_id")
        cells = dealt.select(
            "submission_id", "cod", "segmentos", "sheet_name", "short", F.inline(F.arrays_zip("month", "value", "amount"))
        )
        own = lambda name, amount: F.when(F.col("sheet_name") == name, amount)
        # Adding up integers is many times faster than decimals, and as exact for short amounts.
        units = F.rint(F.col("value") * UNITS).cast("bigint")
        sums = cells.groupBy(*GROUP, "short").agg(
            *[_parts(own(name, F.col("amount"))).alias(name) for name in batch.spec.balance_sheets],
            *[F.coalesce(F.sum(own(name, units)), F.lit(0)).alias(f"{name}_units") for name in batch.spec.balance_sheets],
        )
        result, accounting, notional = map(F.col, batch.spec.balance_sheets)
        result_units, accounting_units, notional_units = [F.col(f"{name}_units") for name in batch.spec.balance_sheets]
        exact = lambda total: (total.cast("decimal(19,0)") * F.lit(Decimal(1) / UNITS)).cast(LEDGER_DECIMAL)
        either = lambda short, long: F.when(F.col("short"), exact(short)).otherwise(long)
        return sums.select(
            *GROUP,
            either(result_units, _total(result)).alias("resultado"),
            either(accounting_units, _total(accounting)).alias("contabil"),
            either(notional_units, _total(notional)).alias("ficticio"),
            either(result_units - accounting_units - notional_units, _total(result, accounting, notional)).alias("diff"),
        )

    return batch.memo("pivot_sheets", build)


def reconcile_balance(batch: Batch) -> DataFrame:
    """Groups where RESULTADO differs from CONTABIL + FICTICIO by more than the tolerance."""
    tol = F.lit(batch.spec.tolerance).cast(LEDGER_DECIMAL)
    return batch.memo(
        "reconcile_balance", lambda: batch.shared(pivot_sheets(batch).where(F.abs(F.col("diff")) > tol), "imbalances")
    )


def worst_imbalances(batch: Batch) -> DataFrame:
    """Imbalances ranked per submission, largest absolute difference first.

    The window is per submission; a submission is one workbook, so a
    partition is bounded by the size of one decoded file.
    """

    def build():
        w = Window.partitionBy("submission_id").orderBy(
            F.abs(F.col("diff")).desc(), F.col("cod"), F.col("segmentos"), F.col("month")
        )
        return reconcile_balance(batch).select(
            "submission_id", F.row_number().over(w).cast("int").alias("rank"),
            "cod", "segmentos", "month", "resultado", "contabil", "ficticio", "diff",
        )

    return batch.memo("worst_imbalances", build)


def format_brl_amounts(batch: Batch) -> DataFrame:
    """The four amounts of every imbalance as Brazilian currency text."""
    return reconcile_balance(batch).select(
        *GROUP,
        *[brl(F.col(c)).alias(f"{c}_brl") for c in ("resultado", "contabil", "ficticio", "diff")],
    )


def _block() -> "F.Column":
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Cod: "), F.col("cod").cast("string")),
        F.concat(F.lit("Segmentos: "), F.col("segmentos")),
        F.concat(F.lit("Mês: "), F.col("month")),
        F.concat(F.lit("RESULTADO = "), brl(F.col("resultado"))),
        F.concat(F.lit("CONTABIL  = "), brl(F.col("contabil"))),
        F.concat(F.lit("FICTICIO  = "), brl(F.col("ficticio"))),
        F.concat(F.lit("Diferença = "), brl(F.col("diff"))),
    )


def imbalance_report(batch: Batch) -> DataFrame:
    """Rejection text per unbalanced workbook: the count, then at most ``report_limit`` blocks."""

    def build():
        k = batch.spec.report_limit
        ranked = worst_imbalances(batch)
        per_sub = ranked.groupBy("submission_id").agg(
            F.count(F.lit(1)).alias("imbalance_count"),
            F.collect_list(F.when(F.col("rank") <= k, F.struct("rank", _block().alias("block")))).alias("blocks"),
        )
        blocks = F.transform(F.array_sort("blocks"), lambda b: b["block"])
        return per_sub.select(
            "submission_id",
            "imbalance_count",
            F.least(F.col("imbalance_count"), F.lit(k)).cast("int").alias("shown"),
            F.concat(
                F.lit("Found "), F.col("imbalance_count").cast("string"), F.lit(" imbalance(s):\n\n"),
                F.array_join(blocks, "\n\n"),
            ).alias("report"),
        )

    return batch.memo("imbalance_report", build)


def batch_worst_imbalances(batch: Batch, k: int = 100) -> DataFrame:
    """The ``k`` largest imbalances of the whole batch, ranked (a top-k report)."""
    order = [F.abs(F.col("diff")).desc(), F.col("submission_id"), F.col("cod"), F.col("segmentos"), F.col("month")]
    top = reconcile_balance(batch).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "submission_id", "cod", "segmentos", "month", "resultado", "contabil", "ficticio", "diff",
    )
