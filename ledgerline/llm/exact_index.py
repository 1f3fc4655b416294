"""Exact deduplication with an index of live texts, kept in cuckoo filters.

The index holds one entry for each distinct text that is live: the digest of
the normalised text, the document that stands for it, and how many have it.
It is spread over tasks by digest. A task looks digests up in a cuckoo filter,
16 bits each in one of two buckets; only where those bits are found is the
whole digest, stored in the same place of the bucket, compared. Entries can be
taken out again, so a text may return after its documents were withdrawn.
When a filter overflows it is built anew, twice as large, from the stored
digests.

Before anything is shuffled, rows of equal texts are merged within stretches
of the input. So a text that a third of all documents share reaches its task
as one row per stretch, and its documents find their group through their
stretch as well.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashing import mix
from ledgerline.llm.shared import numbers, partitions, saved

SLOTS = 4
#: Moves in a row before a filter counts as full.
MOVES = 200
#: About the largest number of entries a task should hold, at some 80 bytes each.
TASK_ENTRIES = 2_000_000
LIVE = "digest binary, keep_id bigint, group_size bigint"
KNOWN, WITHDRAWN, ARRIVED = range(3)

#: The groups of exact duplicates of ``documents``, as DuckDB states them.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal FROM documents
), groups AS (SELECT normal, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY normal)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256 FROM texts JOIN groups USING (normal)
"""


class CuckooIndex:
    """Digests of 32 bytes with a largest id and a count each.

    ``marks`` is the filter: the fingerprints of each bucket. ``entry`` names
    the stored key of every slot.
    """

    def __init__(self, buckets: int = 1 << 10):
        self.keys = np.zeros((0, 4), np.uint64)
        self.keep = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.live = np.zeros(0, bool)
        self.used = 0
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = np.zeros((buckets, SLOTS), np.uint16)
        self.entry = np.full((buckets, SLOTS), -1, np.int64)

    def _mark(self, keys: np.ndarray) -> np.ndarray:
        """The fingerprint of a key, never 0, which means free."""
        return (keys[:, 1] % np.uint64(0xFFFF)).astype(np.uint16) + np.uint16(1)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint, from either of the two."""
        return bucket ^ (mix(mark.astype(np.uint64)) % np.uint64(self.buckets)).astype(np.int64)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] % np.uint64(self.buckets)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and slot of each key, or -1. Fingerprints are compared first, then whole keys where they hit."""
        mark, first = self._mark(keys), self._first(keys)
        at, slot = np.full(len(keys), -1), np.full(len(keys), -1)
        for bucket in (first, self._other(first, mark)):
            row, column = np.nonzero(self.marks[bucket] == mark[:, None])
            same = (self.keys[self.entry[bucket[row], column]] == keys[row]).all(1)
            at[row[same]], slot[row[same]] = bucket[row[same]], column[same]
        return at, slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, or -1."""
        bucket, slot = self._slots(keys)
        return np.where(bucket < 0, -1, self.entry[bucket, slot])

    def delete(self, keys: np.ndarray) -> None:
        """Take distinct keys out of the filter; those not in it don't matter."""
        bucket, slot = self._slots(keys)
        bucket, slot = bucket[bucket >= 0], slot[bucket >= 0]
        self.live[self.entry[bucket, slot]] = False
        self.marks[bucket, slot], self.entry[bucket, slot] = 0, -1

    def insert(self, keys: np.ndarray, keep: np.ndarray, size: np.ndarray) -> None:
        """Add distinct keys; of one already there, the larger id stays and the sizes add up."""
        entry = self.find(keys)
        old, new = entry[entry >= 0], entry < 0
        self.keep[old] = np.maximum(self.keep[old], keep[entry >= 0])
        self.size[old] += size[entry >= 0]
        start, self.used = self.used, self.used + int(new.sum())
        if self.used > len(self.keep):
            room = max(2 * len(self.keep), self.used)
            for name in ("keys", "keep", "size", "live"):
                held = getattr(self, name)
                grown = np.zeros((room, *held.shape[1:]), held.dtype)
                grown[: len(held)] = held
                setattr(self, name, grown)
        added = np.arange(start, self.used)
        self.keys[added], self.keep[added], self.size[added], self.live[added] = keys[new], keep[new], size[new], True
        while not self._place(added):
            self._empty(2 * self.buckets)
            added = np.flatnonzero(self.live)

    def _place(self, entries: np.ndarray) -> bool:
        """Put entries into their buckets, moving others on where both are full; False when that fails.

        All entries move at once; of those that meet in one bucket, each takes
        a free slot of its own, and one may push another entry out.
        """
        bucket, turn = self._first(self.keys[entries]), 0
        while len(entries) and turn < MOVES:
            order = np.argsort(bucket, kind="stable")
            entries, bucket = entries[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.marks[bucket] == 0
            fits = rank < free.sum(1)
            slot = np.argmax(np.cumsum(free, 1) == rank[:, None] + 1, 1)
            # From the third turn on, the first that finds no slot takes one from an older entry.
            pushes = ~fits & (rank == free.sum(1)) if turn > 1 else np.zeros(len(bucket), bool)
            slot[pushes] = (turn + bucket[pushes]) % SLOTS
            taken = fits | pushes
            pushed = self.entry[bucket[pushes], slot[pushes]]
            # A slot filled in this very turn can't be pushed from: its new entry isn't written yet.
            clash = np.isin(bucket[pushes] * SLOTS + slot[pushes], bucket[fits] * SLOTS + slot[fits])
            taken[np.flatnonzero(pushes)[clash]] = False
            pushed, moved_from = pushed[~clash], bucket[pushes][~clash]
            self.entry[bucket[taken], slot[taken]] = entries[taken]
            self.marks[bucket[taken], slot[taken]] = self._mark(self.keys[entries[taken]])
            left, at = np.concatenate([entries[~taken], pushed]), np.concatenate([bucket[~taken], moved_from])
            entries, bucket, turn = left, self._other(at, self._mark(self.keys[left])), turn + 1
        return not len(entries)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        live = np.flatnonzero(self.live)
        return self.keys[live], self.keep[live], self.size[live]


def _keys(digests: pa.Array) -> np.ndarray:
    data = np.frombuffer(digests.cast(pa.binary(32)).buffers()[1], np.uint64)
    return data.reshape(-1, 4)[digests.offset : digests.offset + len(digests)]


def normalised(text: Column) -> Column:
    """A text as it is compared: A-Z count as a-z, all else as it is; null counts as empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(text, F.lit("")), upper, lower)


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``digest`` (SHA-256 of the normalised text), ``stretch`` and ``row`` of each row, written out."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.unhex(F.sha2(normalised(F.col(text_column)), 256)).alias("digest"))
    numbered = rows.withColumns({"stretch": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    return saved(numbered, "text-digests")


def merged(rows: DataFrame) -> DataFrame:
    """Rows of equal texts from :func:`digests` as one for each stretch: its largest id, that row, and the count."""
    top = F.max(F.struct("id", "row"))
    groups = rows.groupBy("digest", "stretch").agg(top.alias("top"), F.count("*").alias("group_size"))
    return saved(groups.select("digest", "stretch", F.col("top.id").alias("keep_id"), "top.row", "group_size"), "merged-digests")


def live_texts(arrived: DataFrame, known: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after ``withdrawn`` texts were deleted from the ``known`` ones and those that ``arrived`` were added.

    ``arrived`` and ``withdrawn`` come from :func:`merged`, ``known`` from an
    earlier call. Returns ``digest, keep_id, group_size``, one row per live text.
    """
    parts = [
        part.select("digest", "keep_id", "group_size", F.lit(step).alias("step"))
        for part, step in ((known, KNOWN), (withdrawn, WITHDRAWN), (arrived, ARRIVED)) if part is not None
    ]
    changes = reduce(DataFrame.unionAll, parts)
    tasks = max(partitions(changes.sparkSession), changes.count() // TASK_ENTRIES + 1)

    def run(batches):
        index = CuckooIndex()
        for batch in batches:
            steps = numbers(batch.column("step"))
            for step in np.unique(steps):
                part = batch.filter(pa.array(steps == step))
                # A null id gives way to any other.
                keep = numbers(part.column("keep_id").fill_null(np.iinfo(np.int64).min))
                coded = part.column("digest").dictionary_encode()
                code, keys = numbers(coded.indices), _keys(coded.dictionary)
                if step == WITHDRAWN:
                    index.delete(keys)
                    continue
                largest, size = np.full(len(keys), np.iinfo(np.int64).min), np.zeros(len(keys), np.int64)
                np.maximum.at(largest, code, keep)
                np.add.at(size, code, numbers(part.column("group_size")))
                index.insert(keys, largest, size)
        keys, keep, size = index.rows()
        for at in range(0, len(keys), 1 << 16):
            own = slice(at, at + (1 << 16))
            held = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(keys[own]), [None, pa.py_buffer(keys[own].tobytes())])
            ids = pa.array(keep[own], mask=keep[own] == np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([held.cast(pa.binary()), ids, pa.array(size[own])], ["digest", "keep_id", "group_size"])

    return changes.repartition(tasks, "digest").sortWithinPartitions("step").mapInArrow(run, LIVE)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each row among those whose texts are equal but for the case of A-Z.

    Returns a row per row of ``docs``: ``id``, ``keep_id`` (the largest id of
    the group, which stays), ``group_size``, ``kept`` and ``digest`` (SHA-256
    of the normalised text). Other columns of ``docs`` are not looked at.

    Null and empty texts are one group. One row of each group is kept, also
    where rows repeat the largest id. A null id never displaces another.
    """
    rows = digests(docs, id_column, text_column)
    parts = merged(rows)
    index = saved(live_texts(parts).where("group_size > 1"), "repeated-texts")
    # Rows reach their group by digest and stretch, so the rows of a large group stay apart.
    own = parts.select("digest", "stretch", F.col("keep_id").alias("own_id"), "row")
    stays = F.max(F.when(F.col("own_id").eqNullSafe(F.col("keep_id")), F.col("row"))).over(Window.partitionBy("digest"))
    groups = own.join(index, "digest").select("digest", "stretch", "keep_id", "group_size", stays.alias("keep_row"))
    alone = F.col("group_size").isNull()
    return rows.join(groups, ["digest", "stretch"], "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "digest",
    )
