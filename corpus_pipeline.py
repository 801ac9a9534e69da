"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns a table:
documents again, or, for the last stage, where their pieces go in training
sequences.  ``run`` writes each stage's table to the shared folder, so a
stopped executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank.llm.decontaminate import find_benchmark
from retailbank.llm.jaccard import near_duplicates
from retailbank.llm.line_dedup import dedup_lines
from retailbank.llm.packing import pack_documents
from retailbank.llm.quality import fit_quality, score_quality
from retailbank.llm.stored import stored

#: Documents scoring less are rejected.
LEAST_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the ``labels`` table, does not reject, with or without an id."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that one with a smaller id already holds; ``n_chars`` follows the text."""
    cleaned = dedup_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates; documents without an id stay."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table; those without an id are told apart by their texts."""
    named = docs.withColumn("name", F.coalesce("doc_id", F.xxhash64("text")))
    texts = named.select(F.col("name").alias("doc_id"), "text")
    leaks = find_benchmark(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), slack=0).where("n_hit > 0").select(F.col("doc_id").alias("name"))
    return named.join(leaks, "name", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the pieces of every document, with or without an id, go in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
