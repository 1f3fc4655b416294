"""Packing documents into training sequences of a fixed length.

Documents become token pieces of at most one sequence. How many pieces there
are of each length is all that packing needs, and that is a table of at most
as many rows as a sequence has tokens. A bin is filled with the longest pieces
that fit; then its smallest piece is exchanged for two others if together they
fill the larger gap more tightly. The same filling is used for as many bins as
the counts allow, so there are few fillings however many documents there are.
Each piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from ledgerline.llm.bpe import byte_letters
from ledgerline.llm.shared import Known, numbers, saved, text_slices

LETTERS = {b: letter for letter, b in byte_letters().items()}
#: Letters and numbers of Latin-1 in lower case, and its white space.
LETTER, NUMBER, SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: How the vocabulary's training split texts into words, for texts in Latin-1.
WORDS = re.compile(rf"[{LETTER}]+|[{NUMBER}]|'(?:[stmd]|re|ve|ll)|[^{SPACE}{LETTER}{NUMBER}]+")


class WordEncoder:
    """Ids by a tokenizer that lower-cases and drops white space, so that words can be looked up one by one.

    Characters of Latin-1 have one form each, so words of them need no
    normalising: they are split and merged at once. Others, and those that may
    hold special tokens, take the tokenizer's own way.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.plain = Known(self._merged)
        self.others = Known(self._encoded)

    def _merged(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isprintable() else "".join([LETTERS[b] for b in word.encode()])
        return array("I", [t.id for t in self.merges.tokenize(letters)]).tobytes()

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self._latin(text)
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if plain is None else plain

    def _latin(self, text: str) -> bytes | None:
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return None
        if "<|" in text:
            return None
        return b"".join(map(self.plain.__getitem__, WORDS.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        plain = self._latin(text)
        return b"".join(map(self.others.__getitem__, text.encode().split())) if plain is None else plain


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int, end: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut the ids of each text, followed by ``end``, into pieces of at most ``length``.

    Returns ``id, piece, start, length, ids`` (little-endian unsigned 32-bit
    ids). A null or blank text gives the single id ``end``. ``split`` and
    ``nth`` number the pieces of one length within a task.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))

    def run(batches):
        encoder, seen, split = WordEncoder(tokenizer), Counter(), TaskContext.get().partitionId()
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for name, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    whole = encoder.encode(text or "") + last
                    for piece, start in enumerate(range(0, len(whole) // 4, length)):
                        own = whole[4 * start : 4 * (start + length)]
                        rows.append((name, piece, start, len(own) // 4, own, split, seen[len(own)]))
                        seen[len(own)] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["id", "piece", "start", "length", "ids", "split", "nth"],
                )

    return texts.mapInArrow(run, "id bigint, piece int, start bigint, length bigint, ids binary, split bigint, nth bigint")


def fillings(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Bins for ``counts[l]`` pieces of each length ``l``: the lengths in a bin, and how many bins are filled so."""
    size, counts, lengths = len(counts) - 1, counts.copy(), np.arange(len(counts))
    out = []
    while counts.any():
        left = counts.copy()
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        bin_, gap = [], size
        while (piece := int(fits[gap])) > 0:
            take = min(int(left[piece]), gap // piece)
            bin_ += [piece] * take
            gap -= piece * take
            left[piece] -= take
            if not left[piece]:
                fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        if gap and len(bin_) > 1:
            smallest = bin_[-1]
            room = gap + smallest
            one = np.flatnonzero(left[: room + 1])
            two = fits[room - one]
            single = (two == one) & (left[one] < 2)
            below = np.concatenate([[0], fits[:-1]])
            two = np.where(single, below[one], two)
            best = int(np.argmax(one + two)) if len(one) else 0
            if len(one) and two[best] and one[best] + two[best] > smallest:
                bin_ = [*bin_[:-1], int(one[best]), int(two[best])]
        uses = Counter(bin_)
        times = min(int(counts[piece]) // n for piece, n in uses.items())
        for piece, n in uses.items():
            counts[piece] -= times * n
        out.append((bin_, times))
    return out


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to saved ``pieces`` with columns ``length``, ``split`` and ``nth``.

    Each sequence holds ``size`` tokens at most, without gaps from 0 on. An
    empty table stays empty.
    """
    sizes = pieces.groupBy("length", "split").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    taken, keys, runs, first = np.zeros(size + 1, np.int64), [], [], 0
    for bin_, times in fillings(counts):
        starts = np.cumsum([0, *bin_[:-1]])
        for piece in sorted(set(bin_)):
            own = [int(s) for s, b in zip(starts, bin_) if b == piece]
            keys.append((piece << 44) + int(taken[piece]))
            # Equal pieces of a bin stand next to each other or apart by exchange; each has its own start.
            runs.append((first, own))
            taken[piece] += times * len(own)
        first += times
    order = np.argsort(keys, kind="stable")
    keys = np.array(keys, np.int64)[order]
    firsts = np.array([runs[i][0] for i in order], np.int64)
    slots = np.array([len(runs[i][1]) for i in order], np.int64)
    begins = np.cumsum(slots) - slots
    offsets = np.array([s for i in order for s in runs[i][1]], np.int64)
    before = Window.partitionBy("length").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("length", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["length", "split"]).withColumn("nth", F.col("nth") + F.col("earlier"))
    numbered = numbered.select(*[c for c in pieces.columns if c != "split"])

    def place(batches):
        for batch in batches:
            key = (numbers(batch.column("length")) << 44) + numbers(batch.column("nth"))
            run = np.searchsorted(keys, key, "right") - 1
            turn = key - keys[run]
            found = [firsts[run] + turn // slots[run], offsets[begins[run] + turn % slots[run]]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, "sequence_id", "offset"])

    schema = StructType([*numbered.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(place, schema).drop("nth")


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end: int = 1) -> DataFrame:
    """The ids of each piece of each document and where they go: ``id, piece, start, length, ids, sequence_id, offset``."""
    return pack(saved(token_pieces(docs, tokenizer, size, end), "pieces"), size)
