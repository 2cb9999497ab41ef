"""Prepare a document corpus for language-model training, stage by stage.

Each stage gets the documents that the one before it kept, as written to Parquet, and
returns documents with the same columns; the last adds token ids. ``run`` applies all
stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, contamination, near_text, quality, suffixes
from shoplake.llm.jobs import held_out, tokenizer_path
from shoplake.llm.links import join_with_few
from shoplake.session import materialize, run_dir
from shoplake.sources.parquet import read_table

#: Documents whose probability of good quality is lower are rejected.
LEAST_QUALITY = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``, a frame with one column ``doc_id``."""
    return join_with_few(docs, materialize(dropped), "doc_id", "left_anti").select(docs.columns)


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below ``LEAST_QUALITY``."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(~held_out())
    scored = quality.score_quality(docs.select("doc_id", "text"), labels)
    return _without(docs, scored.where(F.col("score") < LEAST_QUALITY).select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_text.near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; characters cut in part go whole."""
    cut = suffixes.remove_repeats(docs, whole_characters=True)
    changed, rest = F.size("removed") > 0, F.col("kept").cast("string")
    return cut.withColumns({
        "text": F.when(changed, rest).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length(rest)).otherwise(F.col("n_chars"))
        .cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, and whether they decode to the text."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(docs, ranks, decoded="decoded")
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.withColumn("decodes_to_text", same).drop("decoded")


STAGES = [
    ("quality classifier", reject_poor_text),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each stage's result once."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
