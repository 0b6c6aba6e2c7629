"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: documents of low quality
go, one document of each group of near duplicates stays, passages that stand earlier
in the corpus are cut out, and the rest is packed into sequences. Every stage's result
is written to the folder named by ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import minhash, packing, quality, repeats
from farebox.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labels."""
    statistics = stored(quality.document_statistics(docs.where(quality.fold() != 1)), "statistics")
    trees = quality.fit_quality(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, trees, out_col="__quality").where("__quality >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, that with the smallest doc_id."""
    found = minhash.near_duplicates(docs).where("first_of_component").select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
    named = docs.withColumn("__text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = named.join(found.distinct(), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")))
    return kept.dropDuplicates(["__id", "__hash"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus."""
    rows = docs.select("doc_id", "text", F.struct(*docs.drop("text", "n_chars").columns).alias("__rest"))
    cut = repeats.without_repeats(rows, as_text=True).select("__rest.*", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"))
    return cut.select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the folder's documents; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
