"""Merkle proofs against a tree built by hand. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm import manifest

SCHEMA = "text string, doc_id long, source string, lang string, n_chars long, found string, hash string, tree int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def beside(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for nodes in tree[:-1]:
        first = place // 16 * 16
        out.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        place //= 16
    return out


def expected(rows) -> list[tuple]:
    """What every row must give: id, source, leaf, roots, proof and the root folded from the text found."""
    by_source: dict = {}
    for row in rows:
        text, doc_id, source, lang, n_chars, found = row[:6]
        own, now = (leaf(doc_id, source, lang, n_chars, t) for t in (text, found))
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, own, now, doc_id))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([r[2] for r in sorted(by_source[s], key=lambda r: r[:3])]) for s in order}
    top, out = levels([trees[s][-1][0] for s in order]), []
    for number, s in enumerate(order):
        for place, (_, _, own, node, doc_id) in enumerate(sorted(by_source[s], key=lambda r: r[:3])):
            path = beside(trees[s], place) + beside(top, number)
            for before, after in path:
                node = digest(before + node + after)
            out.append((doc_id, s, own, trees[s][-1][0], "".join(a + b for a, b in path), node, top[-1][0]))
    return out


def table() -> list[tuple]:
    rows = [(f"Text {i}", i, "hot", "en", i, f"Text {i}" if i % 7 else f"text {i}") for i in range(700)]
    rows += [(f"É {i}", 1000 - i, f"source {i % 40}", None, None, f"É {i}") for i in range(90)]
    rows += [(None, 2000, None, "de", 0, None), (None, 2001, "", "de", 0, ""), ("", 2002, "nulls", None, 5, None), ("x" * 300_000, None, "hot", "", 1, "x")]
    rows += [("twice", 3000, "hot", "en", 5, "twice")] * 2
    return [(*row, "own", 1) for row in rows]


@pytest.mark.parametrize("part", [50, 1 << 13])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, part):
    monkeypatch.setattr(manifest, "PART", part)
    rows = table()
    found = manifest.proved_rows(spark.createDataFrame(rows, SCHEMA), "found").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_single_rows_and_empty_tables(spark):
    one = [("a", 1, "s", "en", 1, "a", "own", 1)]
    (row,) = manifest.proved_rows(spark.createDataFrame(one, SCHEMA)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(1, "s", "en", 1, "a") and row["proof"] == ""
    assert manifest.proved_rows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_neighbouring_leaves_ask_for_few_nodes():
    asked = dict(manifest.missing_nodes(np.arange(1000, 9000), 100_000))
    assert {level: len(places) for level, places in asked.items()} == {0: 8 + 8, 1: 14 + 13, 2: 3 + 12, 3: 15 - 3 + 1, 4: 1}
    assert not any(len(places) for _, places in manifest.missing_nodes(np.arange(300), 300))
