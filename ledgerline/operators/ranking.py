"""Row numbers within groups that stay spread when one group holds a large share of the rows.

``Window.partitionBy(group)`` sends every row of a group to one task. Here the
rows are range-partitioned on ``(group, order)`` instead, so a large group is
cut into many splits; each split numbers its rows locally, a small table of
row counts per split and group gives each split's offset, and the offset is
added back. The range-partitioned frame is checkpointed first, so both uses
see the same split assignment. Ranks are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_number_within(df: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within each ``group`` in ``order`` (ties must be broken by ``order``)."""
    spark = df.sparkSession
    splits = max(2 * spark.sparkContext.defaultParallelism, 1)
    placed = (
        df.repartitionByRange(splits, *group, *order)
        .withColumn("_split", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_split", *group).orderBy(*order))
    )
    counts = placed.groupBy("_split", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_split", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keys = ["_split", *group]
    on = [local[k].eqNullSafe(offsets[k]) for k in keys]
    return local.join(offsets, on, "inner").select(
        *[local[c] for c in df.columns], (local["_local"] + offsets["_offset"]).alias(name)
    )
