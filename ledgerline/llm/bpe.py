"""Byte-level BPE by speculation and verification.

For each new word the longest tokens that match, from left to right, are
proposed. A row of tokens is what the merges would give exactly if no merge
could ever have joined two neighbours across their border. Whether a pair of
tokens allows that depends on the two tokens alone, so the pairs of all
proposals are tested together on arrays. Only words with a pair that fails go
through the merges one by one.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerline.llm.shared import text_slices

#: How the vocabulary's training split texts into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int32).max
KNOWN_WORDS = 600_000
SHORT_WORD = 100


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    tokens: list[bytes]
    special: dict[str, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    right: np.ndarray
    left: np.ndarray
    right_until: np.ndarray
    left_until: np.ndarray
    whole: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a byte-level BPE vocabulary file of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        ids, letters = parts["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        halves = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        return cls.build(tokens, special, halves)

    @classmethod
    def build(cls, tokens: list[bytes], special: dict[str, int], halves: np.ndarray) -> "Vocabulary":
        n = len(tokens)
        made, first, second = np.full(n, NEVER), np.full(n, -1), np.full(n, -1)
        for rank in range(len(halves) - 1, -1, -1):
            a, b, t = halves[rank]
            made[t], first[t], second[t] = rank, a, b
        keys = halves[:, 0] << 32 | halves[:, 1]
        order = np.argsort(keys, kind="stable")

        def edge(inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The pieces that ever stood at one edge of each token, and the merge that ended each."""
            pieces, until = [np.arange(n)], [np.full(n, NEVER)]
            while (pieces[-1] >= 0).any():
                at = pieces[-1]
                pieces.append(np.where(at >= 0, inner[at], -1))
                until.append(np.where(at >= 0, made[at], NEVER))
            return np.stack(pieces[:-1]), np.stack(until[:-1])

        right, right_until = edge(second)
        left, left_until = edge(first)
        out = cls(tokens, special, keys[order], order, halves[order, 2], right, left, right_until, left_until, np.ones(n, bool))
        joined = np.flatnonzero(first >= 0)
        sound = np.ones(n, bool)
        sound[joined] = out.apart(first[joined], second[joined], top=False)
        for t in joined[np.argsort(made[joined])]:
            sound[t] &= sound[first[t]] and sound[second[t]]
        out.whole = sound
        return out

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, top: bool = True) -> np.ndarray:
        """Whether no merge joins the end of token ``a`` with the start of token ``b`` next to it.

        A piece at the border of ``a`` and one of ``b`` merge if their rank
        comes before the merges that ended them; of equal ranks the leftmost
        goes first. ``top=False`` leaves out the merge of ``a`` and ``b``.
        """
        fine = np.ones(len(a), bool)
        for i in range(len(self.right)):
            end = self.right[i, a]
            for j in range(len(self.left)):
                start = self.left[j, b]
                if i == j == 0 and not top:
                    continue
                both = np.flatnonzero((end >= 0) & (start >= 0) & fine)
                if not len(both):
                    break
                rank = self.ranks(end[both], start[both])
                joins = (rank < self.right_until[i, a[both]]) & (rank <= self.left_until[j, b[both]]) & (rank < NEVER)
                fine[both[joins]] = False
        return fine

    def encoder(self) -> "Encoder":
        return Encoder(self)


class Encoder:
    """Token ids of texts; the words seen before are kept, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        own = set(vocabulary.special.values())
        self.ids = {t: i for i, t in enumerate(vocabulary.tokens) if t and i not in own and vocabulary.whole[i]}
        self.bytes_of = [self.ids.get(bytes([b]), -1) for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.merges = dict(zip(vocabulary.pair_keys.tolist(), zip(vocabulary.pair_ranks.tolist(), vocabulary.merged.tolist())))
        self.split = regex.compile(SPLIT)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.known: dict[str, bytes] = {}
        self.exact_words = 0

    def propose(self, word: bytes) -> list[int]:
        out, i, n, ids = [], 0, len(word), self.ids
        while i < n:
            for j in range(min(n, i + self.longest), i, -1):
                token = ids.get(word[i:j])
                if token is not None:
                    break
            out.append(token)
            i = j
        return out

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges in order of rank, leftmost first."""
        self.exact_words += 1
        token = [self.bytes_of[b] for b in word]
        if len(token) <= SHORT_WORD:
            return self._merge_short(token)
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (found := self.merges.get(token[i] << 32 | token[after[i]])):
                heapq.heappush(heap, (found[0], i, token[i], token[after[i]], found[1]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, a, b, joined = heapq.heappop(heap)
            if token[i] != a or after[i] >= n or token[after[i]] != b:
                continue
            gone = after[i]
            token[i], token[gone], after[i] = joined, -1, after[gone]
            if after[gone] < n:
                before[after[gone]] = i
            offer(before[i])
            offer(i)
        return [t for t in token if t >= 0]

    def _merge_short(self, token: list[int]) -> list[int]:
        """The same merges without a heap: the lowest rank in a short list is found faster by a search."""
        merges, none = self.merges, (NEVER, -1)
        offers = [merges.get(a << 32 | b, none) for a, b in zip(token, token[1:])]
        while offers and (best := min(offers))[0] < NEVER:
            i = offers.index(best)
            token[i : i + 2] = [best[1]]
            del offers[i]
            if i:
                offers[i - 1] = merges.get(token[i - 1] << 32 | token[i], none)
            if i < len(offers):
                offers[i] = merges.get(token[i] << 32 | token[i + 1], none)
        return token

    def learn(self, words: list[str]) -> None:
        """Encode new words together."""
        raw = [w.encode() for w in words]
        proposed = [self.propose(w) for w in raw]
        counts = np.array([len(p) for p in proposed])
        flat = np.array([t for p in proposed for t in p], np.int64)
        inner = np.ones(len(flat), bool)
        inner[np.cumsum(counts) - 1] = False
        at = np.flatnonzero(inner)
        pairs, where = np.unique(flat[at] << 32 | flat[at + 1] if len(at) else flat[:0], return_inverse=True)
        fine = self.v.apart(pairs >> 32, pairs & 0xFFFFFFFF)
        word = np.repeat(np.arange(len(words)), counts)
        wrong = set(word[at[~fine[where]]].tolist())
        for i, w in enumerate(words):
            ids = self.merge(raw[i]) if i in wrong else proposed[i]
            self.known[w] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        special = {t: np.array([i], np.int32).tobytes() for t, i in self.v.special.items()}
        rows = []
        for text in texts:
            row: list = []
            for part in self.parts.split(text or "") if self.parts and "<" in (text or "") else [text or ""]:
                if part in special:
                    row.append(special[part])
                else:
                    row += self.split.findall(part)
            rows.append(row)
        new = {w for row in rows for w in row if type(w) is str and w not in self.known}
        if new:
            self.learn(list(new))
        known = self.known
        return [np.frombuffer(b"".join([known[w] if type(w) is str else w for w in row]), np.int32) for row in rows]


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in column ``out``, in place of one of that name.

    A null or empty text has no ids. Special tokens written in a text count as such.
    """
    docs = docs.drop(out)

    def run(batches):
        encoder = vocabulary.encoder()
        for batch in batches:
            for part in text_slices(batch, text_column):
                ids = encoder.encode(part.column(text_column).to_pylist())
                ends = pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32))
                flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, flat)], [*part.schema.names, out])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(out, ArrayType(IntegerType()))]))


def decode(rows: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the text its token ids stand for in column ``out``, in place of one of that name.

    No ids, or null, give an empty text; bytes that are not UTF-8 give U+FFFD.
    """
    rows = rows.drop(out)
    tokens = [*vocabulary.tokens, b""]  # the last one stands for a null id

    def run(batches):
        for batch in batches:
            lists = batch.column(ids_column)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)).tolist()
            flat = pc.fill_null(lists.flatten(), -1).to_numpy()
            rows = (flat[a:b].tolist() for a, b in zip([0, *ends], ends))
            texts = [b"".join([tokens[i] for i in ids]).decode("utf-8", "replace") for ids in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(out, StringType())]))


def fingerprint(ids: str):
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256)
