"""From raw documents to token ids in five stages, each stored before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.llm import bpe, decontamination, line_dedup, near_dedup, quality
from carefabric.session import materialize


def _counted(docs: DataFrame) -> DataFrame:
    """docs with n_chars of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without lines that repeat earlier ones; a document of which no word is left goes."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\f\r")) == "")
    return _counted(cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without passages of the benchmark, and without documents that mostly consist of them."""
    return _counted(decontamination.remove_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With the token ids of each text, and the text decoded from them."""
    return bpe.round_trip(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
