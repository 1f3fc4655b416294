"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those that
remain, with the columns of ``documents``; the last returns the token ids of
each document with their places in the training sequences. :func:`run` writes what a stage
returns as Parquet and hands the files to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jobs, minhash, packing, suffixes, templates, toxicity
from ledgerline.llm.shared import saved


def _rewritten(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with their new texts from ``texts`` (``id``, ``text``); documents that lost all their text go.

    Rows that repeat an id take the other columns of one of them. These travel
    as one value, so that no name among them can clash.
    """
    others = docs.drop("text", "n_chars")
    others = others.select(F.col("doc_id").alias("own_id"), F.struct("*").alias("others")).dropDuplicates(["own_id"])
    found = texts.where("left_over").select("id", "text").join(others, F.col("id").eqNullSafe(F.col("own_id")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic, with rows without a text and repeated rows as they are."""
    return toxicity.without_toxic(docs, *jobs.trained_toxicity(docs, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across unrelated ones; a text that was null or blank before stays."""
    texts = templates.drop_templates(docs)
    return _rewritten(docs, texts.withColumn("left_over", (F.col("n_dropped") == 0) | (F.trim("text") != "")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group: the one with the smallest id, whether or not ids repeat or are missing."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text", F.struct("*").alias("row"))
    groups = minhash.near_duplicates(rows, id_column="key").select(F.col("id").alias("key"), "component").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.join(rows.select("key", "doc_id").distinct(), "key").groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages found more than once; a null text becomes an empty one."""
    texts = suffixes.without_repeats(docs)
    return _rewritten(docs, texts.withColumn("left_over", (F.col("n_removed") == 0) | (F.trim("text") != "")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places; a null or empty text is its end mark alone."""
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.packed_documents(docs, file.read()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
