"""Helpers the training-data operators share: saved steps, group iteration, text bytes, components.

Python tasks receive Arrow batches. A batch can hold long texts, so
:func:`text_slices` cuts it into pieces of about a megabyte, and
:func:`grouped` hands over one group of a sorted partition at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.fs import new_work_dir

SLICE_BYTES = 1 << 20


class Known(dict):
    """What ``make`` gives for each word, kept until the words kept take about ``size`` bytes."""

    def __init__(self, make: Callable, size: int = 64 << 20):
        super().__init__()
        self.make, self.size, self.held = make, size, 0

    def __missing__(self, word):
        made = self.make(word)
        # A word, its result and their places take some 300 bytes and, at most, four more for each of its letters.
        self.held += 300 + 4 * len(word)
        if self.held > self.size:
            self.clear()
            self.held = 0
        self[word] = made
        return made


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read of the files.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text each; a longer text comes alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, base + size, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back (null: empty), and the offset where each begins, plus the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of equal integer keys, from batches sorted by them."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [numbers(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for v in values:
            change[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        first = tuple(v[0] for v in values)
        if rest and first != last:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a and rest:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
        last = tuple(v[-1] for v in values)
    if rest:
        yield pa.Table.from_batches(rest)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but for the last) that never split a run of one key."""
    rest: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = numbers(batch.column(key))
        if held >= rows:
            ended = rest[-1].column(key)[-1].as_py()
            cut = int(np.argmax(values != ended)) if (values != ended).any() else batch.num_rows
            if cut:
                rest.append(batch.slice(0, cut))
            if cut < batch.num_rows:
                yield pa.Table.from_batches(rest)
                rest, held, batch = [], 0, batch.slice(cut)
            else:
                continue
        rest.append(batch)
        held += batch.num_rows
    if rest:
        yield pa.Table.from_batches(rest)


def in_block_pairs(df: DataFrame, member: str, blocks: str) -> DataFrame:
    """Copies of the rows of a group such that any two of its members meet in some ``(block_a, block_b)``.

    ``blocks`` names the column with the group's number of blocks. A group of
    one block stays as it is; a larger one is cut by a hash of ``member``, and
    each block meets every other, so no task holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(member), F.col(blocks)).cast("int")
    other = F.explode(
        F.when(F.col(blocks) == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1), lambda j: j != F.col("_own"))
        )
    )
    return (
        df.withColumn("_own", own)
        .withColumn("_other", other)
        .withColumns({"block_a": F.least("_own", "_other"), "block_b": F.greatest("_own", "_other")})
        .drop("_own", "_other")
    )


def linked_groups(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first item it is linked to, directly or through others.

    ``near(i, others)`` tells which of the others link with item ``i``. Items
    that have a group already are never compared again.
    """
    root = np.arange(count)
    rest = np.arange(count)
    while rest.size:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and rest.size:
            hit = near(int(queue.pop()), rest)
            found = rest[hit]
            root[found] = first
            queue.extend(found.tolist())
            rest = rest[~hit]
    return root


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that ``edges (u, v)`` link with another: the smallest id it can reach.

    Alternates two star operations until the edges no longer change: every
    node points its larger neighbours, then its smaller ones, at the smallest
    id it sees. Each round is written out, so nothing is collected.
    """
    pairs = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current, before = saved(pairs, "components"), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = mark
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = wide.unionAll(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        lowest = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = saved(near.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
