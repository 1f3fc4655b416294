"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct runs of ``words`` words. Documents with
equal sets form one class, and one representative of each goes on:

1. The smallest values of 128 hash functions make up a signature. Runs of four
   minima, the bands, name buckets; similar sets share at least one bucket but
   for one pair in a hundred thousand.
2. Of each minimum only the low two bits are kept, packed into four longs.
   Members of a bucket are compared by counting equal bit pairs. The estimate
   is corrected for the quarter of the pairs that agree by chance, and pairs
   more than five standard errors below the threshold are left out.
3. What hangs together by these estimates is compared on the full sets.
   Confirmed links alone make up the result.

A bucket or group of any size is cut into blocks of bounded size that meet in
pairs, and a block gives back one link per member at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import U, mix, shingles
from ledgerline.llm.shared import (
    components, grouped, in_block_pairs, linked_groups, numbers, partitions, saved, text_bytes, text_slices,
)

FUNCTIONS = 128
BITS = 2
BAND = 4
BUCKET_BLOCK = 4096
SHINGLE_BLOCK = 1_000_000
_A = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * U(2) + U(1)
_B = np.random.default_rng(8).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)
SIGNATURE = ["s0", "s1", "s2", "s3"]


def bands_for(similarity: float) -> int:
    """Bands that leave a pair at the threshold without a shared bucket once in 100,000 times."""
    wanted = math.ceil(math.log(1e-5) / math.log(1 - similarity**BAND))
    if wanted * BAND > FUNCTIONS:
        raise ValueError(f"similarity {similarity} is too low for {FUNCTIONS} hash functions")
    return wanted


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each set (none empty), a row per set."""
    values = np.concatenate(sets) >> U(32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), FUNCTIONS), np.uint64)
    for i in range(FUNCTIONS):
        out[:, i] = np.minimum.reduceat((values * _A[i] + _B[i]) >> U(32), starts)
    return out


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, 32 to a 64-bit word."""
    low = (least & U(3)).reshape(len(least), -1, 32)
    return (low << (U(2) * np.arange(32, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a packed signature to others, corrected for chance collisions."""
    differ = one ^ others
    differ = (differ | (differ >> U(1))) & U(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / FUNCTIONS
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def _sketches(docs: DataFrame, words: int, bands: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingles(*text_bytes(part.column("text")), words)
                full = [i for i, s in enumerate(sets) if len(s)]
                least = minima([sets[i] for i in full]) if full else np.zeros((0, FUNCTIONS), np.uint64)
                key = np.zeros((len(full), bands), np.uint64)
                for b in range(bands):
                    for k in range(BAND):
                        key[:, b] = mix(key[:, b] + least[:, b * BAND + k] + U(b + 1))
                place = np.full(len(sets), -1)
                place[full] = np.arange(len(full))
                rows = [key[p].view(np.int64) if p >= 0 else None for p in place]
                signs = packed(least).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array(rows, pa.list_(pa.int64())),
                        *[pa.array(np.where(place >= 0, signs[place, i] if len(full) else 0, 0)) for i in range(4)],
                    ],
                    ["id", "text_key", "n_shingles", "f0", "f1", "bands", *SIGNATURE],
                )

    longs = ", ".join(f"{s} bigint" for s in ["id", "text_key", "n_shingles", "f0", "f1", *SIGNATURE])
    return docs.mapInArrow(sketch, longs.replace("s0 ", "bands array<bigint>, s0 "))


def _likely(classes: DataFrame, lowest: float) -> DataFrame:
    """Links ``(u, v)`` that hold each bucket together by estimated similarity."""
    rows = classes.select(F.explode("bands").alias("bucket"), "class", *SIGNATURE)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / BUCKET_BLOCK))
    rows = in_block_pairs(rows, "class", "blocks").select("bucket", "block_a", "block_b", "class", *SIGNATURE)
    keys = ["bucket", "block_a", "block_b"]

    def compare(batches):
        found_u, found_v = [], []
        for group in grouped(batches, keys):
            ids = numbers(group["class"])
            signs = np.stack([numbers(group[s]) for s in SIGNATURE], axis=1).view(np.uint64)
            root = linked_groups(len(ids), lambda i, rest: estimated(signs[i], signs[rest]) >= lowest)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            found_u.append(ids[linked])
            found_v.append(ids[root[linked]])
            if len(found_u) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found_u, found_v)], ["u", "v"])
                found_u, found_v = [], []
        if found_u:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found_u, found_v)], ["u", "v"])

    placed = rows.repartition(partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys, "class")
    return placed.mapInArrow(compare, "u bigint, v bigint")


def _confirmed(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` that hold each group of ``members`` together by the similarity of the full sets."""
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    rows = members.join(sizes, "component").withColumn("blocks", F.ceil(F.col("n") / SHINGLE_BLOCK))
    rows = in_block_pairs(docs.join(rows, ["id", "text_key"]), "class", "blocks")
    rows = rows.select("component", "block_a", "block_b", "class", "text")
    keys = ["component", "block_a", "block_b"]

    def compare(batches):
        for group in grouped(batches, keys):
            ids, sets = numbers(group["class"]), []
            for batch in group.to_batches():
                for part in text_slices(batch, "text"):
                    sets += shingles(*text_bytes(part.column("text")), words)
            counts = np.array([len(s) for s in sets])
            _, code = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(counts)])
            flag = np.zeros(int(code.max()) + 1, bool)
            held = {"rest": None}

            def near(i, rest):
                if held["rest"] is None or len(held["rest"]) != len(rest) or held["rest"][0] != rest[0]:
                    keep = np.zeros(len(ids), bool)
                    keep[rest] = True
                    held.update(rest=rest, code=code[np.repeat(keep, counts)])
                    held["at"] = np.cumsum(np.concatenate([[0], counts[rest][:-1]]))
                own = code[starts[i] : starts[i + 1]]
                flag[own] = True
                both = np.add.reduceat(flag[held["code"]].astype(np.int64), held["at"])
                flag[own] = False
                return 100 * both >= percent * (counts[i] + counts[rest] - both)

            root = linked_groups(len(ids), near)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["u", "v"])

    placed = rows.repartition(partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys, "class")
    return placed.mapInArrow(compare, "u bigint, v bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of word runs overlap by ``percent`` of their union or more.

    Returns a row per row of ``docs``: ``id``, ``n_shingles`` (size of its
    set), ``component`` (smallest id it is linked with, through others too,
    itself included) and ``kept`` (it is that one). Other columns of ``docs``
    are not looked at.

    A null or blank text has an empty set and is linked with nothing. A row
    without an id is linked with nothing and kept, with a null component. Rows
    that repeat an id are grouped by their own texts.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    sketches = saved(_sketches(docs, words, bands_for(percent / 100)), "minhash")
    sketches = sketches.withColumn("class", F.xxhash64("n_shingles", "f0", "f1"))
    classes = (
        sketches.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("class")
        .agg(F.min(F.struct("id", "text_key")).alias("first"),
             *[F.first(c).alias(c) for c in ["n_shingles", "bands", *SIGNATURE]])
    )
    share = percent / 100
    agree = 0.5**BITS + (1 - 0.5**BITS) * share
    error = math.sqrt(agree * (1 - agree) / FUNCTIONS) / (1 - 0.5**BITS)
    likely = components(_likely(classes, share - 5 * error))
    members = likely.unionAll(likely.select(F.col("component").alias("id"), "component")).distinct()
    members = classes.select("class", "n_shingles", "first.*").join(
        members.withColumnRenamed("id", "class"), "class"
    )
    links = components(_confirmed(docs, members, words, percent)).withColumnRenamed("id", "class")
    placed = classes.select("class", "first.id").join(links, "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("least"))
    placed = placed.join(smallest, "component").select("class", "least")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return sketches.join(placed, "class", "left").select(
        "id", "n_shingles", component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
