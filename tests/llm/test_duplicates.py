"""Near-duplicate texts and vectors, repeated passages and boilerplate lines against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import grid_join, minhash, suffixes, templates, topk

WORDS = [f"{a}{b}" for a in "bcdfglmnprstv" for b in ("a", "ei", "ou", "y")]


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) for _ in range(n)]


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    pick, out = random.Random(seed), list(words)
    for _ in range(changes):
        out[pick.randrange(len(out))] = "changed"
    return out


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def word_runs(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_minhash_groups_equal_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(minhash, "BUCKET_BLOCK", 5)
    monkeypatch.setattr(minhash, "SHINGLE_BLOCK", 2000)
    base = prose(1, 300)
    table = [(i, " ".join(edited(base, i, i % 9))) for i in range(40)]
    table += [(100 + i, " ".join(prose(50 + i // 2, 80))) for i in range(10)]
    table += [(200, None), (201, ""), (202, " \n\t"), (203, "two words"), (204, "Two  WORDS"), (205, "words two"), (206, "É a"), (207, "é a")]
    sets = {i: word_runs(t) for i, t in table}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(sets, links)
    expected = {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert {tuple(r) for r in minhash.near_duplicates(docs(table), percent=85).collect()} == expected
    assert any(root[i] != i for i in range(40)) and any(root[i] == i for i in range(1, 40))


def test_minhash_keeps_rows_without_id_and_groups_repeated_rows(docs, rows):
    found = rows(minhash.near_duplicates(docs([(None, "a b"), (2, "a b"), (2, "a b"), (1, "a b")])))
    assert found == Counter({(None, 1, None, True): 1, (2, 1, 1, False): 2, (1, 1, 1, True): 1})


def test_packed_bits_estimate_similarity():
    numbers = np.random.default_rng(3).integers(0, 2**63, 1300, dtype=np.uint64)
    sets = [np.sort(numbers[:1000]), np.sort(numbers[100:1100]), np.sort(numbers[1000:])]
    signs = minhash.packed(minhash.minima(sets))
    near, far = minhash.estimated(signs[0], signs[1:])
    assert abs(near - 900 / 1100) < 0.15 and abs(far) < 0.15


VECTORS = "vec_id long, embedding array<double>, label int, class string, component string"


def odd_vectors():
    make = np.random.default_rng(5)
    base = make.normal(size=(6, 20))
    out = [(i, (base[i % 6] + make.normal(size=20) * (0.03 * (i % 5))).tolist(), i % 2) for i in range(120)]
    out += [(200 + i, base[0].tolist(), 0) for i in range(5)]
    out += [(300, None, 0), (301, [], 0), (302, [0.0] * 20, 0), (303, [float("nan")] * 20, 0), (304, [None] * 20, 0)]
    return out + [(305, base[0].tolist(), None), (306, [1.0, 2.0], 0), (307, [2.0, 4.0], 0), (308, [float("inf")] * 20, 1)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "INTERVAL", 16)
    monkeypatch.setattr(grid_join, "LEAF", 4)
    table = odd_vectors()
    fit = {i: (np.array(v), l) for i, v, l in table if v and l is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [
        (a, b) for a, (u, k) in fit.items() for b, (v, m) in fit.items()
        if a < b and k == m and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.98
    ]
    count, root = Counter(i for link in links for i in link), smallest_reachable([r[0] for r in table], links)
    expected = {(r[0], count[r[0]], root[r[0]], root[r[0]] == r[0]) for r in table}
    df = spark.createDataFrame([(*r, "x", "y") for r in table], VECTORS)
    assert {tuple(r) for r in grid_join.near_duplicate_vectors(df).collect()} == expected
    assert max(count.values()) > 4


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 30)
    monkeypatch.setattr(topk, "QUERIES", 5)
    monkeypatch.setattr(topk, "COLUMNS", 6)
    table = odd_vectors() + [(500, [1e12] * 20, 0)]
    fit = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in table if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in fit if i % 10 == 0):
        scores = [(-sum(x * y for x, y in zip(fit[q], v)), i) for i, v in fit.items() if i != q and len(v) == len(fit[q])]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)}
    df = spark.createDataFrame([(*r, "x", "y") for r in table], VECTORS)
    assert {tuple(r) for r in topk.top_scores(df, df["vec_id"] % 10 == 0).collect()} == expected


def test_rows_that_repeat_an_id_ask_for_themselves(spark, rows):
    table = [(10, [1.0, 0.0]), (10, [1.0, 0.0]), (10, [0.0, 2.0]), (3, [0.5, 0.5])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    assert rows(topk.top_scores(df, df["vec_id"] == 10, k=2, scale=2)) == {
        (10, 1, 10, 4): 2, (10, 2, 3, 2): 2, (10, 1, 3, 4): 1, (10, 2, 10, 0): 1,
    }


@pytest.mark.parametrize("bucket", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, bucket):
    monkeypatch.setattr(suffixes, "BUCKET_NAME", bucket)
    base = " ".join(prose(9, 500))
    table = [
        (1, "a" * 900), (2, None), (3, ""), (4, base), (5, base[100:1300] + "X" + base[1301:]), (6, "xyz" * 70), (6, "xyz" * 70),
        (7, "é" * 150), (None, "pq" * 101), (8, "q" * 199), (9, base[:700] + base[:700]), (10, "abc" * 67 + "ab"), (11, "ab" * 100),
        (12, base[500:699]), (13, base[500:700]),
    ]
    strings = Counter(b[s : s + 200] for _, t in table for b in [(t or "").encode()] for s in range(len(b) - 199))
    expected = Counter()
    for i, text in table:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 199):
            if strings[raw[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[i, len(raw), kept, sum(gone), len(re.findall(b"\1+", bytes(gone)))] += 1
    found = suffixes.without_repeats(docs(table)).select("id", "n_bytes", "kept", "n_removed", "n_spans")
    assert Counter((r[0], r[1], bytes(r[2]), *r[3:]) for r in found.collect()) == expected


def test_texts_that_repeat_themselves_at_any_distance(docs):
    table = [(n, ("".join(prose(n, 200))[: n - 1] + "\n") * 4) for n in (*range(134, 141), 199, 200, 201)]
    found = {r["id"]: r["n_removed"] for r in suffixes.without_repeats(docs(table)).collect()}
    assert found == {n: 4 * n for n, _ in table}


def test_boilerplate_lines_go_and_copies_stay(docs):
    notice = "Posted by user{} in the general section"
    table = [(i, "\n".join([" ".join(prose(i, 30)), notice.format(i), " ".join(prose(900 + i, 8))])) for i in range(12)]
    table += [(100 + i, "\n".join(" ".join(prose(500 + k, 20)) for k in range(3))) for i in range(15)]
    table += [(200, None), (201, ""), (202, "\n\n"), (203, "12 34\n56")]
    found = {r["id"]: r for r in templates.drop_templates(docs(table)).collect()}
    assert len(found) == len(table)
    for i, text in table:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not line.startswith("Posted by")]
        assert found[i]["text"] == (None if text is None else "\n".join(kept))
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (0 if text is None else len(lines), len(lines) - len(kept))


def test_words_that_vary_inside_a_template(docs):
    names = ["Ana", "Bea", "Cai", "Dov", "Eli", "Fay", "Gus", "Hal", "Ivo", "Jan", "Kim", "Lea"]
    table = [(i, " ".join(prose(i, 30)) + f"\nThis page was written by {n} for all our readers") for i, n in enumerate(names)]
    assert {r["n_dropped"] for r in templates.drop_templates(docs(table)).collect()} == {1}


def test_several_templates_of_one_opening(docs):
    names = ["Ana", "Bea", "Cai", "Dov", "Eli", "Fay", "Gus", "Hal", "Ivo", "Jan", "Kim", "Lea"]
    endings = ["written by {} for all our readers", "printed for {} in the old town", "drawn with {} on a rainy day"]
    table = [(100 * k + i, " ".join(prose(100 * k + i, 30)) + "\nThis page was " + e.format(n)) for k, e in enumerate(endings) for i, n in enumerate(names)]
    assert {r["n_dropped"] for r in templates.drop_templates(docs(table)).collect()} == {1}


def test_a_text_of_very_many_lines(docs):
    table = [(i, " ".join(prose(i, 30)) + "\nRead section 4 now") for i in range(20)]
    table.append((99, "\n".join([*(f"Read section {i} now" for i in range(50_000)), *prose(99, 30_000)])))
    found = {r["id"]: r for r in templates.drop_templates(docs(table)).collect()}
    assert found[3]["n_dropped"] == 1 and found[99]["n_dropped"] == 50_000 and found[99]["text"] == "\n".join(prose(99, 30_000))


def test_notices_longer_than_the_rest_of_the_page(docs):
    notice = " ".join(prose(3000, 60))
    table = [(i, " ".join(prose(i, 9)) + "\n" + notice) for i in range(12)]
    found = {r["id"]: r["text"] for r in templates.drop_templates(docs(table)).collect()}
    assert found == {i: t.split("\n")[0] for i, t in table}


def test_empty_tables(docs, spark):
    none = docs([])
    vectors = spark.createDataFrame([], VECTORS)
    for found in (
        minhash.near_duplicates(none), suffixes.without_repeats(none), templates.drop_templates(none),
        grid_join.near_duplicate_vectors(vectors), topk.top_scores(vectors, vectors["vec_id"] == 0),
    ):
        assert found.collect() == []
