"""Removing passages that repeat anywhere in the corpus, byte by byte, by sorted suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same text or another. Sorting the suffixes at every
byte would move each text hundreds of times over, so only some suffixes are
sorted, chosen so that no repeat escapes:

1. Each string of ``length`` bytes is named by the smallest hash among its
   runs of ``GRAM`` bytes. Equal strings have equal names. Neighbouring
   strings mostly share one, which makes a stretch of strings the unit.
2. Names that occur once in the corpus can't belong to a repeat. Only the
   stretches of the others go on, with their bytes.
3. Sampled splitters range-partition these suffixes by the leading bytes of
   the run that names them. Within a bucket the 64-bit hashes of the whole
   strings are sorted, and equal neighbours are repeats. A name never crosses
   a border between buckets, so nothing is compared across one.

Names too frequent for one bucket are settled by counting their strings over
the whole cluster instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import U, prefix_sums, range_hash
from ledgerline.llm.shared import numbers, partitions, saved, text_bytes, text_slices, whole_groups

GRAM = 64
#: Stretches of one name that a single bucket may hold; more are counted cluster-wide.
BUCKET_NAME = 20_000
BUCKET_ROWS = 2000
KEY = ["row_key", "id_key"]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Stretches of starts whose strings share a name: ``text, first, last, name, lead, times``.

    ``first`` and ``last`` are starts in ``data``, ``lead`` the first eight
    bytes of the naming run, and ``times`` is 2 if that run occurs more than
    once in the stretch, which can then repeat itself: either one of the
    strings holds it twice, or there are more strings than can hold one.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "name", "lead", "times")}
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = range_hash(sums, at, at + gram) << U(8)
    place = (at & 255).astype(np.uint64)
    width = length - gram + 1
    low = sliding_min(grams | place, width)
    high = sliding_min(grams | (U(255) - place), width)
    starts = np.arange(len(low))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = np.flatnonzero(starts + length <= offsets[text + 1])
    if not len(inside):
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "name", "lead", "times")}
    name, text = low[inside] >> U(8), text[inside]
    twice = (low[inside] & U(255)) + (high[inside] & U(255)) != U(255)
    new = np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])])
    begin = np.flatnonzero(new)
    end = np.concatenate([begin[1:], [len(inside)]]) - 1
    first = inside[begin]
    run = first + (((low[inside[begin]] & U(255)).astype(np.int64) - first) & 255)
    lead = np.zeros(len(begin), np.int64)
    for k in range(8):
        lead = lead << 8 | data[run + min(k, gram - 1)]
    return {
        "text": text[begin], "first": first, "last": inside[end], "name": name[begin].view(np.int64), "lead": lead,
        "times": 1 + (np.maximum.reduceat(twice, begin) | (end - begin >= width)).astype(np.int64),
    }


def repeated_starts(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` occur more than once among them."""
    strings = range_hash(sums, starts, starts + length)
    order = np.argsort(strings, kind="stable")
    same = strings[order][1:] == strings[order][:-1]
    out = np.zeros(len(starts), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All starts of the stretches, and the stretch of each."""
    counts = last - first + 1
    owner = np.repeat(np.arange(len(first)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner], owner


def _names(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = stretches(*text_bytes(part.column("text")), length)
                at = pa.array(found["text"])
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(k).take(at) for k in KEY], pa.array(found["name"]), pa.array(found["times"])],
                    [*KEY, "name", "times"],
                )

    return saved(texts.mapInArrow(run, "row_key bigint, id_key bigint, name bigint, times bigint"), "suffix-names")


def _chosen(batches, length: int):
    """Slices of texts with their stretches whose names are in the row's list ``names``."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            found = stretches(data, offsets, length)
            lists = part.column("names")
            wanted = np.repeat(np.arange(len(part)), numbers(lists.value_lengths()))
            pairs = np.stack([wanted, lists.flatten().to_numpy()], axis=1).astype(np.int64)
            own = np.stack([found["text"], found["name"]], axis=1).astype(np.int64)
            kind = np.dtype([("a", np.int64), ("b", np.int64)])
            keep = np.isin(np.ascontiguousarray(own).view(kind).ravel(), np.ascontiguousarray(pairs).view(kind).ravel())
            yield part, data, offsets, {k: v[keep] for k, v in found.items()}


def _bucketed(texts: DataFrame, names: DataFrame, length: int) -> DataFrame:
    """Repeats ``(begin, end)`` by sorting the stretches of ``names`` in range partitions."""

    def suffixes(batches):
        for part, data, offsets, found in _chosen(batches, length):
            own = [data[a : b + length].tobytes() for a, b in zip(found["first"].tolist(), found["last"].tolist())]
            at = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [*[part.column(k).take(at) for k in KEY], pa.array(found["lead"]), pa.array(found["name"]),
                 pa.array(found["first"] - offsets[found["text"]]), pa.array(own, pa.binary())],
                [*KEY, "lead", "name", "first", "own"],
            )

    def sort(batches):
        for rows in whole_groups(batches, "name", BUCKET_ROWS):
            own = rows["own"].combine_chunks()
            data, sizes = np.frombuffer(b"".join(own.to_pylist()), np.uint8), numbers(pc.binary_length(own)).astype(np.int64)
            base = np.cumsum(sizes) - sizes
            starts, owner = _expand(base, base + sizes - length)
            hit = np.flatnonzero(repeated_starts(prefix_sums(data), starts, length))
            if not len(hit):
                continue
            starts, owner = starts[hit], owner[hit]
            new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + length)])
            begin = np.flatnonzero(new)
            end = np.concatenate([begin[1:], [len(hit)]]) - 1
            at, shift = owner[begin], numbers(rows["first"])[owner[begin]] - base[owner[begin]]
            yield pa.RecordBatch.from_arrays(
                [*[rows[k].combine_chunks().take(pa.array(at)) for k in KEY], pa.array(starts[begin] + shift),
                 pa.array(starts[end] + shift + length)],
                [*KEY, "begin", "end"],
            )

    rows = texts.join(names, KEY).mapInArrow(
        suffixes, "row_key bigint, id_key bigint, lead bigint, name bigint, first bigint, own binary"
    )
    rows = rows.repartitionByRange(partitions(texts.sparkSession), "lead", "name").sortWithinPartitions("lead", "name")
    return rows.mapInArrow(sort, "row_key bigint, id_key bigint, begin bigint, end bigint")


def _counted(texts: DataFrame, names: DataFrame, length: int) -> DataFrame:
    """Repeats ``(begin, end)`` by counting each string of the stretches of ``names`` over the cluster."""

    def strings(batches):
        for part, data, offsets, found in _chosen(batches, length):
            starts, owner = _expand(found["first"], found["last"])
            text = found["text"][owner]
            yield pa.RecordBatch.from_arrays(
                [*[part.column(k).take(pa.array(text)) for k in KEY],
                 pa.array(range_hash(prefix_sums(data), starts, starts + length).view(np.int64)), pa.array(starts - offsets[text])],
                [*KEY, "string", "begin"],
            )

    rows = texts.join(names, KEY).mapInArrow(strings, "row_key bigint, id_key bigint, string bigint, begin bigint")
    rows = saved(rows, "suffix-strings")
    often = rows.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return rows.join(often, "string").select(*KEY, "begin", (F.col("begin") + length).alias("end"))


def without_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that starts more than once in the corpus.

    Returns a row per row of ``docs``: ``id``, ``n_bytes``, ``kept`` (the
    remaining bytes), ``text`` (the same as text, without the rests of
    characters that a cut divided), ``n_removed`` and ``n_spans`` (maximal
    removed runs). Other columns are not looked at.

    A null text counts as empty. Texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other, like any other equal texts.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("id", "text", F.xxhash64("id", "text").alias("row_key"), F.coalesce("id", F.lit(-1)).alias("id_key"))
    names = _names(texts.select("text", *KEY), length)
    often = saved(names.groupBy("name").agg(F.sum("times").alias("n")).where("n > 1"), "suffix-repeated-names")

    def by_text(limit):
        return names.join(often.where(limit).select("name"), "name").groupBy(*KEY).agg(F.collect_set("name").alias("names"))

    spans = _bucketed(texts, by_text(F.col("n") <= BUCKET_NAME), length)
    if not often.where(F.col("n") > BUCKET_NAME).isEmpty():
        spans = spans.unionAll(_counted(texts, by_text(F.col("n") > BUCKET_NAME), length))
    spans = spans.groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def remove(batches):
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = []
            for name, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "spans"))):
                raw, kept, at, runs = text.encode(), [], 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                    runs += begin > at or not runs
                    kept.append(raw[at:begin])
                    at = max(at, end)
                kept = b"".join([*kept, raw[at:]])
                rows.append((name, len(raw), kept, kept.decode("utf-8", "ignore"), len(raw) - len(kept), runs))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "n_bytes", "kept", "text", "n_removed", "n_spans"]
            )

    return texts.join(spans, KEY, "left").mapInArrow(
        remove, "id bigint, n_bytes bigint, kept binary, text string, n_removed bigint, n_spans bigint"
    )
