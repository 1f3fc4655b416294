"""A Merkle manifest of a dataset: one root hash vouches for every row, and each row can prove that it belongs.

Each source has a tree of its own over its rows in order of their ids; the
roots of the sources are the leaves of a tree above them. A node is the hash
of up to 16 nodes in a row. A row's proof is the nodes beside its path to the
root.

Proofs are made for many rows at a time. A task takes a part of the leaves,
works out which nodes of all their proofs together it can't compute from them,
fetches each of these once, computes the nodes that several proofs share once,
and then writes out the proof of every leaf by itself. A part of neighbouring
leaves misses some 30 nodes a level, however many leaves it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import grouped, partitions, saved
from ledgerline.operators.ranking import row_number_within

WIDTH = 16
#: Leaves that a task proves together, at about a kilobyte each.
PART = 1 << 13
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree above those of the sources, which are numbered from 1.
TOP = 0
PROOFS = "doc_id bigint, source string, leaf string, subroot string, proof string, folded_root string"
PROOF_NAMES = [field.split()[0] for field in PROOFS.split(", ")]
#: Rows handed over at once; a proof is several kilobytes long.
BATCH = 1024


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """The hash of one row: each value with its length in bytes before it, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def level_sizes(leaves: int) -> list[int]:
    """How many nodes a tree has on each level, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // WIDTH))
    return sizes


def missing_nodes(places: np.ndarray, leaves: int) -> Iterator[tuple[int, np.ndarray]]:
    """The fewest nodes that prove all ``places`` of a tree together: per level, those not computed from below."""
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        runs = np.unique(places // WIDTH)
        beside = (runs[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        yield level, np.setdiff1d(beside[beside < size], places)
        places = runs


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves (tree, place, size, hash)``, and these, with their ``level``.

    ``size`` is the number of nodes on the level; a root's is 1. Each level is
    written out and is a sixteenth of the one below.
    """
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", "size", "hash")]
    while not (below := levels[-1].where("size > 1")).isEmpty():
        above = [F.floor(F.col("place") / WIDTH).alias("place"), F.ceil(F.col("size") / WIDTH).alias("size")]
        run = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.array_join(F.transform(run, lambda node: node["hash"]), "")
        nodes = below.withColumn("own", F.struct(*above)).groupBy("tree", "own").agg(F.sha2(joined, 256).alias("hash"))
        levels.append(saved(nodes.select("tree", F.lit(len(levels)).alias("level"), "own.*", "hash"), "tree-level"))
    return reduce(DataFrame.unionAll, levels)


def _placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows (source, doc_id, leaf, found)`` with their tree, their place in it, its size and their part; and how many trees."""
    order = ["source", "doc_id", "leaf", "found"]
    rows = row_number_within(saved(rows, "leaves"), [], order, "row").withColumn("part", F.floor((F.col("row") - 1) / PART))
    rows = saved(rows, "ordered-leaves")
    # Rows meet what is known of their source part by part, so those of a large source stay apart.
    parts = rows.groupBy("source", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    sizes = parts.groupBy("source").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    sources = saved(row_number_within(sizes, [], ["source"], "tree"), "sources").withColumnRenamed("source", "own")
    own = F.col("source").eqNullSafe(F.col("own"))
    known = parts.select("source", "part").join(sources, own).select("own", F.col("part").alias("own_part"), "tree", "first", "size")
    placed = rows.join(known, own & (F.col("part") == F.col("own_part"))).select(
        "part", "tree", (F.col("row") - F.col("first")).alias("place"), "size", "source", "doc_id", "leaf", "found"
    )
    return saved(placed, "placed-leaves"), sources.count()


def _requests(leaves: DataFrame, sources: int) -> DataFrame:
    """The nodes that each part of the leaves has to fetch: ``part, tree, level, place``."""

    def run(batches):
        for table in grouped(batches, ["part"]):
            part, trees, places, sizes = (table.column(c).to_numpy() for c in ("part", "tree", "place", "size"))
            own, starts = np.unique(trees, return_index=True)
            asked = [(t, sizes[a], places[a:b]) for t, a, b in zip(own.tolist(), starts, [*starts[1:], len(trees)])]
            asked.append((TOP, sources, own - 1))
            found = [(t, level, missing) for t, size, known in asked for level, missing in missing_nodes(known, int(size))]
            counts = [len(missing) for *_, missing in found]
            if sum(counts):
                tree, level = (np.repeat(np.array([row[i] for row in found], np.int64), counts) for i in (0, 1))
                columns = [np.full(len(tree), part[0]), tree, level, np.concatenate([missing for *_, missing in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "tree", "level", "place"])

    rows = leaves.select("part", "tree", "place", "size")
    rows = rows.repartition(partitions(leaves.sparkSession), "part").sortWithinPartitions("part", "tree", "place")
    return rows.mapInArrow(run, "part bigint, tree bigint, level bigint, place bigint")


class _Tree:
    """The part of one tree that some of its leaves and the fetched nodes give, with what its proofs share."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[int, dict[int, str]]):
        self.runs: list[dict[int, list[str]]] = []
        known = leaves
        for level, count in enumerate(level_sizes(size)[:-1]):
            known = known | fetched.get(level, {})
            runs = {run: [known[p] for p in range(run * WIDTH, min(run * WIDTH + WIDTH, count))] for run in {p // WIDTH for p in known}}
            known = {run: sha256("".join(nodes)) for run, nodes in runs.items()}
            self.runs.append(runs)
        self.root = known[0]
        self._above: dict[tuple[int, int], str] = {}

    def proof(self, place: int, level: int = 0) -> str:
        """The nodes beside the path from a node to the root; upper parts are put together once."""
        if level == len(self.runs):
            return ""
        known = self._above.get((level, place))
        if known is None:
            run, at = self.runs[level][place // WIDTH], place % WIDTH
            known = "".join(run[:at]) + "".join(run[at + 1 :]) + self.proof(place // WIDTH, level + 1)
            if level:
                self._above[level, place] = known
        return known

    def folded(self, place: int, node: str) -> str:
        """The root that follows if ``node`` stands at a place among the leaves."""
        for runs in self.runs:
            run, at = runs[place // WIDTH], place % WIDTH
            node, place = sha256("".join((*run[:at], node, *run[at + 1 :]))), place // WIDTH
        return node


def _proofs(leaves: DataFrame, fetched: DataFrame, sources: int) -> DataFrame:
    """The proof of every leaf, part by part."""
    columns = ["part", "tree", "level", "place", "hash", "size", "doc_id", "source", "found"]
    nodes = fetched.select(*[F.col(c) if c in fetched.columns else F.lit(None).alias(c) for c in columns])
    rows = leaves.withColumns({"level": F.lit(-1).cast("bigint"), "hash": F.col("leaf")}).select(*columns)
    rows = rows.unionAll(nodes).repartition(partitions(leaves.sparkSession), "part").sortWithinPartitions("part", "tree", "level", "place")

    def run(batches):
        for table in grouped(batches, ["part"]):
            fetched, own = {}, {}
            for _, tree, level, place, node, size, *row in zip(*(c.to_pylist() for c in table.columns)):
                if level < 0:
                    own.setdefault(tree, (size, []))[1].append((place, node, *row))
                else:
                    fetched.setdefault(tree, {}).setdefault(level, {})[place] = node
            trees = {t: _Tree(size, {r[0]: r[1] for r in rows}, fetched.get(t, {})) for t, (size, rows) in own.items()}
            top = _Tree(sources, {t - 1: tree.root for t, tree in trees.items()}, fetched.get(TOP, {}))
            for t, (_, rows) in own.items():
                tree, above = trees[t], top.proof(t - 1)
                for at in range(0, len(rows), BATCH):
                    out = []
                    for place, leaf, doc_id, source, found in rows[at : at + BATCH]:
                        root = top.root if found is None else top.folded(t - 1, tree.folded(place, found))
                        out.append((doc_id, source, leaf, tree.root, tree.proof(place) + above, root))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(zip(*out))], PROOF_NAMES
                    )

    return rows.mapInArrow(run, PROOFS)


def proved_rows(docs: DataFrame, found_text: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """The place of every row in the manifest of ``docs``, with its proof.

    ``found_text`` names a column with the texts of a copy that is to be
    checked against the manifest. Returns a row per row of ``docs``:
    ``doc_id``, ``source``, ``leaf`` (hash of the row), ``subroot`` (of its
    source), ``root`` (of the table), ``proof`` (the hashes beside its path,
    from left to right and bottom to top), and ``folded_root``, which follows
    from the proof and the row as found: it is ``root`` only if nothing changed.

    Nulls differ from empty texts; rows without a source have a tree of their
    own, before all others. Rows that repeat an id are all kept, in the order
    of their hashes. Columns other than those of ``FIELDS`` don't count. An
    empty table has no root and no rows.
    """
    fields = [F.col(id_column if c == "doc_id" else c) for c in FIELDS]
    leaf = leaf_hash(*fields)
    found = F.lit(None).cast("string")
    if found_text is not None:
        # Only rows that changed are hashed again, and folded one by one.
        found = F.when(~F.col("text").eqNullSafe(F.col(found_text)), leaf_hash(*fields[:-1], F.col(found_text)))
    rows = docs.select("source", F.col(id_column).cast("bigint").alias("doc_id"), leaf.alias("leaf"), found.alias("found"))
    leaves, sources = _placed(rows)
    below = tree_nodes(leaves.select("tree", "place", "size", F.col("leaf").alias("hash")))
    subroots = below.where("size = 1").select(
        F.lit(TOP).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(sources).cast("bigint").alias("size"), "hash"
    )
    above = tree_nodes(saved(subroots, "subroots"))
    root = above.select(F.max_by("hash", "level")).first()[0]
    fetched = _requests(leaves, sources).join(below.unionAll(above).drop("size"), ["tree", "level", "place"])
    return _proofs(leaves, fetched, sources).withColumn("root", F.lit(root).cast("string"))
