"""Properties of coercion, month parsing, reconciliation and the melt, checked on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import KEY_HEADERS, BatchBuilder
from ledgerline.functions.months import month_date
from ledgerline.functions.numbers import cell_amount, cell_code, cell_decimal
from ledgerline.operators import checks, publish, reconcile

WHITE = "\t\n\x0b\x0c\r\x85         　 "
NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")
MONTHS = {m: i % 12 + 1 for i, m in enumerate(
    "jan fev mar abr mai jun jul ago set out nov dez jan feb mar apr may jun jul aug sep oct nov dec".split())}
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _strip(s: str) -> str:
    return s.strip(WHITE)


def amount(s):
    if s is None or _strip(s) == "":
        return 0.0
    t = _strip(s)
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def code(s):
    if s is None:
        return None
    t = _strip(s)
    if t == "":
        return 0
    if not NUMBER.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if d != d.to_integral_value() or not (-(2**63) <= d <= 2**63 - 1):
        return None
    return int(d)


def label_date(label):
    m = re.fullmatch(rf"([A-Za-z]{{3}})[{WHITE}]*/[{WHITE}]*([0-9]{{2}}|[0-9]{{4}})", label)
    if not m or m.group(1).lower() not in MONTHS:
        return None
    y = int(m.group(2))
    if len(m.group(2)) == 2:
        y += 1900 if y >= 69 else 2000
    return dt.date(y, MONTHS[m.group(1).lower()], 1)


cell_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.eE+-  \tx,", max_size=10),
    st.from_regex(r"\A ?[+-]?[0-9]{1,20}(\.[0-9]{0,12})?([eE][+-]?[0-9]{1,3})? ?\Z"),
    st.text(alphabet="0123456789.eE+-", min_size=1, max_size=8),
)


@SETTINGS
@given(st.lists(cell_text, min_size=50, max_size=200))
def test_cell_coercion_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", cell_amount(F.col("t")).alias("a"), cell_code(F.col("t")).alias("c"), cell_decimal(F.col("t")).alias("d")
    ).collect()
    for r in got:
        want = amount(r.t)
        assert (r.a is None) == (want is None), r.t
        if want is not None:
            assert r.a == want, r.t
            assert r.d is not None or abs(want) >= 1e28, r.t
        assert r.c == code(r.t), r.t


label_text = st.builds(
    lambda a, s1, s2, y: f"{a}{s1}/{s2}{y}",
    st.sampled_from(["Jan", "FEV", "dez", "Feb", "Abc", "Sep", "out", "Mai", "Janeiro", "J4n"]),
    st.sampled_from(["", " ", " ", "  "]),
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["25", "2025", "68", "69", "99", "00", "025", "5"]),
)


@SETTINGS
@given(st.lists(label_text, min_size=20, max_size=80))
def test_month_dates_match_the_rules(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    for r in df.select("label", month_date(F.col("label")).alias("d")).collect():
        assert r.d == label_date(r.label), r.label


def _balanced_workbook(rng: random.Random, n_accounts: int):
    months = ["Jan/25", "Fev/25", "Mar/25"]
    segs = ["Empresas I", "Select", "MEI", "Prospera"]
    rows = {s: [] for s in ("RESULTADO", "CONTABIL", "FICTICIO", "SALDO_MEDIO", "SALDO_PONTA")}
    for _ in range(n_accounts):
        cod, seg = str(rng.randint(1000, 1050)), rng.choice(segs)
        c = [Decimal(rng.randint(-10**8, 10**8)) / 100 for _ in months]
        f = [Decimal(rng.randint(-10**6, 10**6)) / 100 for _ in months]
        r = [a + b for a, b in zip(c, f)]
        for sheet, vals in (("RESULTADO", r), ("CONTABIL", c), ("FICTICIO", f), ("SALDO_MEDIO", c)):
            rows[sheet].append([cod, "linha", seg, "p"] + [None if v == 0 else str(v) for v in vals])
    return [(name, KEY_HEADERS + months, rs) for name, rs in rows.items()]


@SETTINGS
@given(st.integers(min_value=0, max_value=10**6), st.integers(min_value=1, max_value=40))
def test_balanced_input_has_no_imbalance_in_any_row_order(spark, seed, n):
    rng = random.Random(seed)
    sheets = _balanced_workbook(rng, n)
    shuffled = [(name, headers, rng.sample(rs, len(rs))) for name, headers, rs in reversed(sheets)]
    batch = BatchBuilder().submission(1, 0, sheets).submission(2, 0, shuffled).batch(spark)
    assert reconcile.reconcile_balance(batch).count() == 0
    sums = {r.submission_id: r.t for r in reconcile.pivot_sheets(batch).groupBy("submission_id").agg(
        F.sum("resultado").alias("t")).collect()}
    assert sums[1] == sums[2]
    verdicts = {r.submission_id: r.accepted for r in checks.submission_verdict(batch).collect()}
    assert verdicts == {1: True, 2: True}


@SETTINGS
@given(st.integers(min_value=0, max_value=10**6))
def test_melt_preserves_totals(spark, seed):
    rng = random.Random(seed)
    sheets = _balanced_workbook(rng, 25)
    batch = BatchBuilder().submission(1, 0, sheets).batch(spark)
    melted = publish.melt_to_ledger(batch)
    total = melted.agg(F.sum("value")).first()[0] or Decimal(0)
    expected = sum(Decimal(c) for _, _, rs in sheets for r in rs for c in r[4:] if c is not None)
    assert total == expected
    cells = sum(1 for _, _, rs in sheets for r in rs for c in r[4:] if c is not None and Decimal(c) != 0)
    assert melted.count() == cells


def test_exact_decimals_round_half_up(spark):
    df = spark.createDataFrame([("0.00000000005",), ("-0.00000000005",), ("1234567.89",), (" 1e-3 ",)], "t string")
    got = [r.d for r in df.select(cell_decimal(F.col("t")).alias("d")).collect()]
    assert got == [Decimal("0.0000000001"), Decimal("-0.0000000001"), Decimal("1234567.8900000000"), Decimal("0.0010000000")]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(0, 10**6)), min_size=1, max_size=300, unique_by=lambda t: t[2]))
def test_split_row_numbers_equal_a_window(spark, items):
    from pyspark.sql import Window

    from ledgerline.operators.ranking import row_number_within

    df = spark.createDataFrame(items, "g string, t int, id long")
    got = {r.id: r.rank for r in row_number_within(df, ["g"], ["t", "id"]).collect()}
    want = {r.id: r.rank for r in df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).alias("rank")).collect()}
    assert got == want
