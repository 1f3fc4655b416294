"""Toxicity scores for texts, written plainly or in disguise.

Disguised words are restored by a noisy channel. A suspicious word becomes a
lattice: a digit or sign may stand for a letter or for nothing, a letter
repeated over and over for one, and single letters set apart for a word. The
likeliest path under a character trigram model of the corpus is the restored
word (Viterbi). The classifier then sees the words of the text together with
the restored ones.

The character model counts every document. The classifier is a logistic
regression on word beginnings that are telling in the labelled texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import Known, saved, text_bytes, text_slices

#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h",
}
SIGNS = re.escape("".join(STANDS_FOR))
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}._-]+[^\W\d_]|^[{SIGNS}]+[^\W\d_]|[^\W\d_][{SIGNS}]+$|([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\w)[^\W\d_](?:[ ._-][^\W\d_]){2,}(?!\w)")
#: The same with digits and signs among the letters.
SPACED_SIGNS = re.compile(rf"(?<!\w)(?:[^\W\d_]|[{SIGNS}])(?:[ ._-](?:[^\W\d_]|[{SIGNS}])){{2,}}(?!\w)")
#: More than three of one character in a row say no more than three letters, or one sign, do.
LONG_RUN = re.compile(r"(.)\1{3,}")
EDGES = "\t .,;:!?\"'()[]{}<>|*#$%&+=~^/\\-_"
#: Labelled documents that the classifier learns from at most.
FIT_ROWS = 8000
RIDGE = 3e-5
SYMBOLS = 28  # border, a-z, any other letter
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other over all texts; a table of fixed size."""

    def count(batches):
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, _ = text_bytes(part.column("text"))
                s = _SYMBOL[data]
                if len(s) > 2:
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(SYMBOLS**3, np.int64)
    for gram, n in docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts


class Restorer:
    """The likeliest plain word behind a disguised one."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        self.cost = -np.log(table / table.sum(axis=2, keepdims=True))

    @staticmethod
    def _symbol(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def word(self, noisy: str) -> str:
        """Viterbi over the readings of each character; a state is the last two letters kept.

        The letters of a path are a chain of pairs, so time grows with the length of the word only.
        """
        states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        previous = ""
        for c in LONG_RUN.sub(lambda run: run[1] * (3 if run[1].isalpha() else 1), noisy):
            if c in STANDS_FOR:
                readings = [(letter, 1.0 + math.log(len(STANDS_FOR[c]))) for letter in STANDS_FOR[c]] + [("", 3.0)]
            elif c.isalpha():
                readings = [(c, 0.0)] + ([("", 0.5)] if c == previous else [])
            else:
                readings = [("", 0.5)]
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, text) in states.items():
                for letter, extra in readings:
                    if letter:
                        s = self._symbol(letter)
                        key, total, out = (b, s), cost + extra + self.cost[a, b, s], (text, letter)
                    else:
                        key, total, out = (a, b), cost + extra, text
                    if key not in after or total < after[key][0]:
                        after[key] = (total, out)
            states, previous = after, c
        text = min(((cost + self.cost[a, b, 0], (a, b), text) for (a, b), (cost, text) in states.items()), key=lambda path: path[:2])[2]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


class Reader:
    """The distinct words of a text: as written, and restored where they look disguised."""

    def __init__(self, restorer: Restorer):
        self.restorer = restorer
        self.known = Known(self.forms, 48 << 20)

    def forms(self, word: str) -> tuple[str, ...]:
        plain = word.strip(EDGES)
        if DISGUISED.search(word):
            restored = {self.restorer.word(w) for w in (word, plain) if w}
            return tuple({plain, *restored} - {""})
        return (plain,) if plain else ()

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        out = set().union(*map(self.known.__getitem__, set(text.split())))
        for spaced in set(SPACED.findall(text)):
            joined = re.sub(r"[ ._-]", "", spaced)
            out.update((joined, self.restorer.word(joined)))
        for spaced in set(SPACED_SIGNS.findall(text)):
            joined = re.sub(r"[ ._-]", "", spaced)
            if not joined.isalpha() and any(c.isalpha() for c in joined):
                out.update(self.restorer.word(w) for w in {joined, joined.strip(EDGES)})
        return out


def beginnings(word: str) -> list[str]:
    """The word with a mark at its end, and its beginnings of four letters and more."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 12) + 1))]


@dataclass
class Classifier:
    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        total = self.bias + sum(self.weights[t] for t in {t for w in words for t in beginnings(w)} & self.weights.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    @classmethod
    def fit(cls, terms: list[list[str]], labels: np.ndarray) -> "Classifier":
        """Weigh the terms of the labelled texts together."""
        telling = sorted({t for own in terms for t in own})
        if not telling:
            rate = (labels.sum() + 0.5) / (len(labels) + 1)
            return cls({}, math.log(rate / (1 - rate)))
        at = {t: i for i, t in enumerate(telling)}
        # Each text holds few of the terms, so only these are kept: which text, and which term.
        text = np.repeat(np.arange(len(terms)), [len(own) for own in terms])
        term = np.array([at[t] for own in terms for t in own], np.int64)
        w, moved, speed = np.zeros(len(at) + 1), np.zeros(len(at) + 1), np.zeros(len(at) + 1)
        for step in range(1, 401):
            score = np.bincount(text, w[term], len(terms)) + w[-1]
            off = (1 / (1 + np.exp(-score)) - labels) / len(labels)
            slope = np.append(np.bincount(term, off[text], len(at)) + RIDGE * w[:-1], off.sum())
            moved, speed = 0.9 * moved + 0.1 * slope, 0.999 * speed + 0.001 * slope**2
            w = w - 0.05 * (moved / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        return cls({t: float(w[i]) for t, i in at.items()}, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", rows: int = FIT_ROWS) -> tuple[Restorer, Classifier]:
    """Fit the character model on all ``docs`` with a column ``text``, the classifier on up to ``rows`` labelled ones.

    The labelled rows are those with the lowest hashes of their ids, whatever
    their order. Without any labels every text scores one half.
    """
    restorer = Restorer(trigram_counts(docs))
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IS NOT NULL")
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    # At most ``rows`` ids and labels are broadcast.
    found = docs.select(F.col(id_column).alias("id"), "text").join(F.broadcast(chosen), "id").select("text", "label")

    def terms_in(rows: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
        """The distinct beginnings in each text, or those among ``wanted``."""

        def read(batches):
            reader = Reader(restorer)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                        own = {t for w in reader.words(text) for t in beginnings(w)}
                        own = sorted(own if wanted is None else own & wanted)
                        yield pa.RecordBatch.from_arrays([pa.array([own], pa.list_(pa.string())), pa.array([label], pa.int32())], ["terms", "label"])

        return rows.mapInArrow(read, "terms array<string>, label int")

    found = saved(found, "labelled-texts")
    toxic = found.where("label = 1")
    least = max(3, 0.01 * toxic.count())
    per_term = lambda rows: rows.select(F.explode("terms").alias("term"), "label").groupBy("term")
    frequent = per_term(terms_in(toxic, None)).count().where(F.col("count") >= least)
    frequent = frozenset(r["term"] for r in frequent.collect())
    # Terms found in at least as many toxic texts as others.
    telling = per_term(terms_in(found, frequent)).agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("n"))
    telling = frozenset(r["term"] for r in telling.where("2 * toxic >= n").collect())
    rows = terms_in(found, telling).collect()
    return restorer, Classifier.fit([r["terms"] for r in rows], np.array([r["label"] for r in rows], np.float64))


def score(docs: DataFrame, restorer: Restorer, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: toxic is likelier) of each row; a null text scores like an empty one."""

    def run(batches):
        reader = Reader(restorer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = [classifier.score(reader.words(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, score double")


def without_toxic(docs: DataFrame, restorer: Restorer, classifier: Classifier, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score below ``threshold``."""

    def run(batches):
        reader = Reader(restorer)
        for batch in batches:
            for part in text_slices(batch, text_column):
                yield part.filter(pa.array([classifier.score(reader.words(t)) < threshold for t in part.column(text_column).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)
