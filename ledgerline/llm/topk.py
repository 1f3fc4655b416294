"""Exact nearest vectors by inner product, by branch and bound over columns.

Components are scaled to integers. Queries and candidates meet in groups of
bounded size. A group keeps its candidates column by column and adds up the
inner products a block of dimensions at a time. What the remaining dimensions
can still add is at most the product of both remaining lengths; candidates
that can't reach the best ``k`` any more are dropped, and the columns of the
others are read on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.embeddings import matrix, usable
from ledgerline.llm.shared import grouped, numbers, partitions, saved

CANDIDATES = 8192
QUERIES = 1024
COLUMNS = 16
_EXACT = 2.0**53


def _remaining(rows: np.ndarray, step: int) -> np.ndarray:
    """Lengths of what is left of each row after each block of dimensions."""
    squares = np.cumsum((rows * rows)[:, ::-1], axis=1)[:, ::-1]
    ends = range(step, rows.shape[1], step)
    return np.sqrt(np.stack([squares[:, e] for e in ends] + [np.zeros(len(rows))]))


def best(query: np.ndarray, others: np.ndarray, columns: np.ndarray, ids: np.ndarray, left_q, left_c, head, k: int) -> tuple[np.ndarray, list[int]]:
    """Ids and scores of the ``k`` best candidates among ``others``; ``columns`` holds a dimension per row."""
    alive = np.flatnonzero(others)
    score = head[alive]
    slack = 1e-9 * (1 + np.sqrt((query * query).sum()) * float(left_c[0].max(initial=0)))
    for b, start in enumerate(range(0, len(query), COLUMNS)):
        if b:
            score = score + query[start : start + COLUMNS] @ columns[start : start + COLUMNS, alive]
        if len(alive) > k:
            room = left_q[b] * left_c[b, alive] + slack
            bar = np.partition(score - room, len(alive) - k)[len(alive) - k]
            keep = score + room >= bar
            alive, score = alive[keep], score[keep]
    if np.abs(score).max(initial=0) + slack * 1e9 < _EXACT:
        exact = score.astype(np.int64).tolist()
    else:
        whole = [int(x) for x in query]
        exact = [sum(a * int(b) for a, b in zip(whole, columns[:, i])) for i in alive]
    order = sorted(range(len(alive)), key=lambda i: (-exact[i], ids[alive[i]]))[:k]
    return ids[alive[order]], [max(-(2**63), min(2**63 - 1, exact[i])) for i in order]


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` highest integer inner products of each query row with all other rows, ties to the smaller id.

    Components count as ``floor(scale * x)``. Returns ``query_id, rank, id,
    score``, with fewer than ``k`` rows where there are fewer candidates. Other
    columns of ``vectors`` are not looked at.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part. Vectors of different lengths are not
    compared. Scores outside the range of a long stand at its end. Rows that
    repeat an id are rows of their own: each asks for itself, with a list of
    its own, and finds the others.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
    )
    rows = rows.where(F.col("id").isNotNull() & usable("vector")).withColumn("size", F.size("vector"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    slabs, blocks = max(1, -(-n // CANDIDATES)), max(1, -(-asked // QUERIES))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    candidates = rows.withColumn("slab", part(slabs)).withColumn("block", every(blocks)).withColumn("asks", F.lit(False))
    queries = rows.where("asks").withColumn("block", part(blocks)).withColumn("slab", every(slabs))
    keys = ["size", "slab", "block"]
    met = candidates.unionByName(queries).repartition(partitions(vectors.sparkSession), *keys)

    def search(batches):
        for group in grouped(batches, keys):
            asks, ids, rows = numbers(group["asks"]).astype(bool), numbers(group["id"]), numbers(group["row"])
            if not asks.any():
                continue
            whole = np.floor(scale * matrix(group["vector"]))
            wanted, others = whole[asks], whole[~asks]
            columns = np.ascontiguousarray(others.T)
            left_q, left_c = _remaining(wanted, COLUMNS), _remaining(others, COLUMNS)
            head = wanted[:, :COLUMNS] @ columns[:COLUMNS]
            found = []
            for i, (own, row) in enumerate(zip(ids[asks].tolist(), rows[asks].tolist())):
                near, scores = best(wanted[i], rows[~asks] != row, columns, ids[~asks], left_q[:, i], left_c, head[i], k)
                found += zip([own] * len(near), [row] * len(near), near.tolist(), scores)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["query_id", "row", "id", "score"])

    found = met.sortWithinPartitions(*keys, "id").mapInArrow(search, "query_id bigint, row bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
