"""Near-duplicate vectors by an epsilon grid order join.

Two vectors are linked when they carry the same label and their cosine reaches
a threshold. For unit vectors that means a distance of at most epsilon.

1. Equal vectors of a label form one class that is compared once.
2. Unit vectors are projected on their leading principal directions. A
   projection never lengthens a distance. The grid cells of width epsilon
   along these directions order the vectors, and range partitions cut that
   sequence into intervals of bounded length.
3. Intervals are paired if their cells touch and their bounding boxes are
   within epsilon. Each pair is joined recursively: halves whose boxes are
   further apart are skipped, the rest is compared in double precision.

A pair of intervals gives back a count of links and one link to a group for
each member, so a dense cluster is counted in full but never listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.embeddings import matrix, usable
from ledgerline.llm.shared import components, grouped, numbers, partitions, saved

INTERVAL = 512
LEAF = 128
DIRECTIONS = 6
#: Vectors that the principal directions are fitted on. They set the order of the sequence only, not what is linked.
FIT_ROWS = 5000


def unit(vectors: np.ndarray) -> np.ndarray:
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponent)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def directions(rows: list) -> dict[int, np.ndarray]:
    """Principal directions of the sampled vectors, for each vector length among them."""
    found = {}
    for size in {len(v) for v in rows}:
        sample = unit(np.array([v for v in rows if len(v) == size], np.float64))
        _, axes = np.linalg.eigh(sample.T @ sample)
        found[size] = axes[:, ::-1][:, :DIRECTIONS]
    return found


def _apart(low_a, high_a, low_b, high_b) -> float:
    gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return float(np.sqrt((gap * gap).sum()))


def joined(a: np.ndarray, b: np.ndarray, box_a: np.ndarray, box_b: np.ndarray, reach: float, cosine: float) -> np.ndarray:
    """Whether each row of ``a`` links with each row of ``b``; ``box_*`` hold the rows' projections."""
    out = np.zeros((len(a), len(b)), bool)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        pa_, pb_ = box_a[i:j], box_b[k:m]
        if _apart(pa_.min(0), pa_.max(0), pb_.min(0), pb_.max(0)) > reach:
            continue
        if max(j - i, m - k) <= LEAF:
            out[i:j, k:m] = a[i:j] @ b[k:m].T >= cosine
        elif j - i >= m - k:
            todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
    return out


def groups_of(link: np.ndarray) -> np.ndarray:
    """The smallest index each row can reach through a symmetric matrix of links."""
    root = np.arange(len(link))
    u, v = np.nonzero(link)
    while len(u):
        before = root.copy()
        np.minimum.at(root, u, root[v])
        root = root[root]
        if (before == root).all():
            break
    return root


def _sequence(classes: DataFrame, reach: float) -> DataFrame:
    """Classes in grid order, cut into intervals: ``interval, label, size, class, copies, place, vector``."""
    axes = directions([r[0] for r in classes.select("vector").limit(FIT_ROWS).collect()])
    kind = classes.schema["vector"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            sizes = numbers(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = unit(matrix(part.column("vector")))
                place = vectors @ axes[size] if size in axes else vectors[:, :DIRECTIONS]
                place = np.pad(place, ((0, 0), (0, DIRECTIONS - place.shape[1])))
                cells = pa.FixedSizeListArray.from_arrays(pa.array(np.floor(place / reach).astype(np.int32).ravel()), DIRECTIONS)
                places = pa.FixedSizeListArray.from_arrays(pa.array(place.ravel()), DIRECTIONS)
                columns = [*part.columns, cells.cast(pa.list_(pa.int32())), places.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "cell", "place"])

    order = ["label", "size", "cell", "class"]
    schema = f"class bigint, label bigint, size int, copies bigint, vector {kind}"
    ordered = classes.select("class", "label", "size", "copies", "vector").mapInArrow(
        project, f"{schema}, cell array<int>, place array<double>"
    )
    ordered = ordered.repartitionByRange(partitions(classes.sparkSession), *order).sortWithinPartitions(*order)

    def cut(batches):
        interval = TaskContext.get().partitionId() << 32
        last, filled = None, 0
        for batch in batches:
            names = []
            for key in zip(numbers(batch.column("label")).tolist(), numbers(batch.column("size")).tolist()):
                if key != last or filled == INTERVAL:
                    interval, last, filled = interval + 1, key, 0
                filled += 1
                names.append(interval)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.int64())], [*batch.schema.names, "interval"])

    return saved(ordered.mapInArrow(cut, f"{schema}, cell array<int>, place array<double>, interval bigint"), "grid")


def _pairs(sequence: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals ``(a, b)``, an interval with itself too, that may hold links."""
    lows = [F.min(F.col("place")[i]).alias(f"low{i}") for i in range(DIRECTIONS)]
    highs = [F.max(F.col("place")[i]).alias(f"high{i}") for i in range(DIRECTIONS)]
    boxes = sequence.groupBy("interval", "label", "size").agg(*lows, *highs)

    def cells(i: int, more: int):
        first, last = (F.floor(F.col(f"{end}{i}") / reach).cast("int") for end in ("low", "high"))
        return F.explode(F.sequence(first - more, last + more)).alias(f"at{i}")

    on = ["label", "size", "at0", "at1"]
    left = boxes.select("*", cells(0, 0)).select("*", cells(1, 0)).alias("l")
    right = boxes.select("*", cells(0, 1)).select("*", cells(1, 1)).alias("r")
    gap = [
        F.greatest(F.lit(0.0), F.col(f"l.low{i}") - F.col(f"r.high{i}"), F.col(f"r.low{i}") - F.col(f"l.high{i}"))
        for i in range(DIRECTIONS)
    ]
    return (
        left.join(right, on)
        .where(F.col("l.interval") <= F.col("r.interval"))
        .where(sum((g * g for g in gap[1:]), gap[0] * gap[0]) <= reach * reach)
        .select(F.col("l.interval").alias("a"), F.col("r.interval").alias("b"))
        .distinct()
    )


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Link vectors of equal label and length with a cosine of ``cosine`` or more.

    Returns a row per row of ``vectors``: ``id``, ``n_links`` (other vectors
    linked with it directly), ``component`` (smallest id it can reach, itself
    included) and ``kept`` (it is that one). Other columns are not looked at.

    A vector that is null, empty, all zero or has a component that is null or
    not finite links with nothing, nor does one without a label. A row without
    an id counts among the links of others, but gets no component.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.col(vector_column).alias("vector"),
    )
    fit = usable("vector") & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("class", F.when(fit, F.xxhash64("label", "vector")))
    classes = saved(
        rows.where("class IS NOT NULL")
        .groupBy("class")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")),
        "vector-classes",
    )
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    sequence = _sequence(classes, reach)
    pairs = saved(_pairs(sequence, reach), "interval-pairs")
    sides = pairs.select("a", "b", F.col("a").alias("interval")).unionAll(
        pairs.where("a < b").select("a", "b", F.col("b").alias("interval"))
    )
    met = sequence.join(sides, "interval").select("a", "b", "interval", "class", "copies", "place", "vector")

    def compare(batches):
        for group in grouped(batches, ["a", "b"]):
            names, copies = numbers(group["class"]), numbers(group["copies"])
            first = numbers(group["interval"]) == group["a"][0].as_py()
            whole, place = unit(matrix(group["vector"])), matrix(group["place"])
            alone = bool(first.all())
            one, two = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
            link = joined(whole[one], whole[two], place[one], place[two], reach, cosine)
            if alone:
                link |= link.T
                np.fill_diagonal(link, False)
                square = link
            else:
                square = np.zeros((len(names), len(names)), bool)
                square[np.ix_(one, two)] = link
                square |= square.T
            count = square @ copies
            hit = np.flatnonzero(count)
            root = groups_of(square)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[hit]), pa.array(count[hit]), pa.array(names[root[hit]])], ["class", "links", "root"]
            )

    placed = met.repartition(partitions(vectors.sparkSession), "a", "b").sortWithinPartitions("a", "b", "interval", "class")
    found = saved(placed.mapInArrow(compare, "class bigint, links bigint, root bigint"), "vector-links")
    joined_up = components(found.select(F.col("class").alias("u"), F.col("root").alias("v")))
    result = (
        classes.select("class", "id", "copies")
        .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .join(joined_up.withColumnRenamed("id", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    least = result.groupBy("component").agg(F.min("id").alias("least"))
    result = result.join(least, "component").select(
        "class", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return rows.select("id", "class").join(result, "class", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
