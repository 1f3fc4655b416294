"""Fill-in-the-middle texts against DuckDB, and back to the texts they were made of. All texts are made up for the tests."""

from __future__ import annotations

import compare
import duckdb

from ledgerline.llm import jobs
from ledgerline.llm.fill_middle import FILL_IN_MIDDLE_SQL, fill_in_middle, restored

ODD = ["", None, " ", "a", "\n\n", "x<P>y", "<M>", "<", "S><P", "<<S", "é\U0001f600\r\n" * 40, "word " * 100_000]


def test_documents_equal_the_duckdb_statement(spark, data_dir):
    con = duckdb.connect()
    compare.register_tables(con, str(data_dir / "sf0.001"), ["documents"])
    columns, got = compare.spark_rows(jobs.fill_in_middle_documents(spark, str(data_dir / "sf0.001")))
    assert got == compare.duck_rows(con, FILL_IN_MIDDLE_SQL, columns)


def test_every_text_comes_back(docs):
    texts = dict(enumerate(ODD * 8))
    rows = fill_in_middle(docs([*texts.items(), (None, "no id"), (3, "again")])).withColumn("text", restored()).collect()
    assert {r["id"]: r["text"] for r in rows if r["text"] not in ("no id", "again")} == {i: t or "" for i, t in texts.items()}
    assert len(rows) == len(texts) + 2
    assert {r["form"] for r in rows if texts.get(r["id"]) in ("", None, "x<P>y", "<M>") and r["text"] != "no id"} == {"plain"}
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs([])).collect() == []


def test_cuts_fall_between_units(docs):
    table = [(i, "one  two three\nfour ") for i in range(40)] + [(99, " starts with a space")]
    rows = fill_in_middle(docs(table), unit=r"\S++\s*+", plain_percent=0).collect()
    borders = {0, 5, 9, 15, 20}
    for r in rows:
        if r["id"] == 99:
            assert (r["form"], r["n"]) == ("plain", 0)
        else:
            assert r["n"] == 4 and {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= borders
