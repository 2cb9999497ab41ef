"""The text operators applied to the tables of an input folder.

Every function takes the session and the folder that holds the tables and returns one row
per document (or vector), with digests of the operator's full output where that output
is long.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (bpe, contamination, disclosure, divergence, factors, language, near_text, near_vectors,
                          quality, resampling, sharding, suffixes, token_files)
from shoplake.session import run_dir
from shoplake.sources.parquet import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return bpe.encode_texts(docs, ranks, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place."""
    path = run_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def held_out() -> Column:
    """The fifth of all documents whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 and more counts as good."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out())
    return quality.score_quality(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    return language.predict_language(docs.drop("lang"), docs.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    carry = [(F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    shards = sharding.stratified_shards(docs, 8, carry=carry)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in a benchmark passage, and of which items."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = contamination.find_overlaps(docs, read_table(spark, folder, "benchmark"))
    n_hit = contamination.hit_words("runs")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), "longest_match")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that an earlier document has already, in runs of 50 or more."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffixes.remove_repeats(docs, width=50).select(
        "doc_id", n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in runs of 13 or more that an earlier document has already."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return factors.remove_repeated_words(docs, width=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; the first document of each group is kept."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_text.near_duplicate_groups(docs, percent=75).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of the same label; the first vector of each group is kept."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"])
    return near_vectors.linked_vectors(vectors, least=0.93).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms each source overuses."""
    docs = read_table(spark, folder, "documents", ["text", "lang", "source"])
    return divergence.audit_sources(docs, least_docs=3, most_terms=200)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each kind, and where."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = disclosure.mask_personal_data(docs)
    base = F.filter("spans", lambda span: span["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in disclosure.KINDS[:4]]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{kind}")
              for kind, others in zip(disclosure.KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the longer documents, those like the benchmark more often."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return resampling.resample_like(docs, read_table(spark, folder, "benchmark", ["text"]))
