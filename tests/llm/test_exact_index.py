"""Exact duplicates and their index, against a dictionary and DuckDB. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import compare
import duckdb
import numpy as np
import pytest

from ledgerline.llm import exact_index, jobs
from ledgerline.llm.exact_index import CuckooIndex


def keys(numbers) -> np.ndarray:
    return np.stack([np.random.default_rng(int(n)).integers(0, 1 << 63, 4, dtype=np.uint64) for n in numbers])


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_index_inserts_deletes_and_grows():
    index, pick = CuckooIndex(buckets=2), random.Random(5)
    held: dict[int, list[int]] = {}
    for _ in range(30):
        new = pick.sample(range(600), 60)
        index.insert(keys(new), np.array(new), np.ones(60, np.int64))
        for n in new:
            held[n] = [n, held.get(n, [n, 0])[1] + 1]
        gone = pick.sample(range(600), 25)
        index.delete(keys(gone))
        for n in gone:
            held.pop(n, None)
        assert {n for n in range(600) if index.find(keys([n]))[0] >= 0} == set(held)
    found, keep, size = index.rows()
    assert sorted(zip(keep.tolist(), size.tolist())) == sorted(map(tuple, held.values()))
    assert index.buckets * exact_index.SLOTS >= len(held) and (found == keys(keep)).all()


def test_equal_fingerprints_are_told_apart_by_their_keys():
    index, same = CuckooIndex(), np.array([[7, 9, 1, 0], [7, 9, 2, 0], [7, 9, 3, 0]], np.uint64)
    index.insert(same[:2], np.array([1, 2]), np.array([1, 1]))
    assert index.find(same).tolist()[:2] == [0, 1] and index.find(same)[2] == -1
    index.delete(same[:1])
    assert index.find(same).tolist() == [-1, 1, -1]


def test_groups_equal_brute_force(docs):
    pick = random.Random(1)
    texts = [pick.choice(["", None, "The end", "the END", "É", "é", "a\n", "a", "K", "k", "long " * 50_000]) for _ in range(90)]
    table = [*enumerate(texts), (7, texts[7]), (7, texts[7]), (None, "The end"), (None, "only here")]
    groups: dict[str, list] = {}
    for i, text in table:
        groups.setdefault(lower(text), []).append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    rows = exact_index.exact_duplicates(docs(table)).collect()
    expected = sorted((str(i), str(largest[lower(t)]), len(groups[lower(t)])) for i, t in table)
    assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"]) for r in rows) == expected
    kept = [(r["id"], bytes(r["digest"])) for r in rows if r["kept"]]
    assert sorted(str(i) for i, _ in kept) == sorted(str(i) for i in largest.values())
    assert len({d for _, d in kept}) == len(groups)
    assert exact_index.exact_duplicates(docs([])).collect() == []


def test_withdrawn_texts_may_return(docs):
    merged = lambda rows: exact_index.merged(exact_index.digests(docs(rows)))
    live = lambda index: sorted((r["keep_id"], r["group_size"]) for r in index.collect())
    first = exact_index.saved(exact_index.live_texts(merged([(1, "a"), (2, "A"), (3, "b"), (4, "c")])), "test-index")
    assert live(first) == [(2, 2), (3, 1), (4, 1)]
    later = exact_index.live_texts(merged([(5, "a"), (6, "c")]), known=first, withdrawn=merged([(2, "A"), (9, "never seen")]))
    assert live(later) == [(3, 1), (5, 1), (6, 2)]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_documents_equal_the_duckdb_statement(spark, data_dir, folder):
    con = duckdb.connect()
    compare.register_tables(con, str(data_dir / folder), ["documents"])
    columns, got = compare.spark_rows(jobs.exact_duplicate_documents(spark, str(data_dir / folder)))
    assert got == compare.duck_rows(con, exact_index.EXACT_DUPLICATES_SQL, columns)
