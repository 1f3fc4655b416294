"""The training-data jobs: each takes ``(spark, folder)`` and returns one DataFrame over a table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, exact_index, fill_middle, grid_join, licenses, manifest, minhash, packing, suffixes, templates, threads, topk, toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by an overlap of their five-word runs of at least 85 percent."""
    return minhash.near_duplicates(documents(spark, folder), percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of at least 0.98, with the number of direct links."""
    return grid_join.near_duplicate_vectors(embeddings(spark, folder)).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    return topk.top_scores(embeddings(spark, folder), F.col("vec_id") % 50 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level BPE ids of every document, and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.read(tokenizer_file("byte_bpe_50k.json"))
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), bpe.fingerprint("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of all documents, packed into training sequences of 4096 tokens, with their places."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.packed_documents(documents(spark, folder), file.read())
    return packed.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that lie in a 200-byte string found more than once."""
    return suffixes.without_repeats(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across unrelated documents."""
    return templates.drop_templates(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def held_out(id_column: str = "doc_id"):
    """A fixed quarter of the documents that no classifier learns from, to measure it on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def trained_toxicity(docs: DataFrame, folder: str) -> tuple[toxicity.Restorer, toxicity.Classifier]:
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity.train(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, by a classifier that has not seen the held-out ones."""
    docs = documents(spark, folder)
    return toxicity.score(docs, *trained_toxicity(docs, folder)).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with the sentences that show them."""
    return licenses.license_scan(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def threaded_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, each linked to the one it answers."""
    return threads.reply_order(messages).withColumnRenamed("conversation", "conv_id")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those of equal text; the one with the largest id stays."""
    return exact_index.exact_duplicates(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the fill-in-the-middle text of every document, and of the text restored from it."""
    return fill_middle.fill_in_middle(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def manifest_proofs(docs: DataFrame, found_text: str) -> DataFrame:
    """Whether each document, with the text found in a copy, still belongs to the manifest of the originals."""
    return manifest.proved_rows(docs, found_text).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
