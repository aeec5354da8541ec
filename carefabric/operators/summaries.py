"""Small stored summaries of registry files, from which overlaps between files are estimated.

A summary is a theta sketch of a file's facility numbers: a bounded sample by hash, of which Spark can
take intersections and differences.  With 2^14 entries an estimate is off by about 0.8 % of the numbers
in the two files together, and exact for files with fewer numbers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_ENTRIES = 14


def stored_summaries(spark: SparkSession, table: str) -> DataFrame | None:
    """(file, summary) of a summary table, or None before the first file."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def add_summaries(files: DataFrame, table: str) -> DataFrame:
    """Summarise the files of (file, nofinesset) that the table lacks, and return the whole table."""
    spark = files.sparkSession
    known = stored_summaries(spark, table)
    if known is not None:
        files = files.join(known.select("file"), "file", "left_anti")
    files.groupBy("file").agg(F.theta_sketch_agg("nofinesset", LOG_ENTRIES).alias("summary")).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def shared_numbers(summaries: DataFrame) -> DataFrame:
    """(file_a, file_b, shared, only_a, only_b) estimated for every pair of files from their summaries alone."""
    # A few names of files, each paired with the later ones.
    names = summaries.agg(F.collect_set("file").alias("names"))
    pairs = names.select(F.explode("names").alias("file_a"), "names").select("file_a", F.explode(F.filter("names", lambda n: n > F.col("file_a"))).alias("file_b"))
    both = (pairs.join(summaries.select(F.col("file").alias("file_a"), F.col("summary").alias("a")), "file_a")
            .join(summaries.select(F.col("file").alias("file_b"), F.col("summary").alias("b")), "file_b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return both.select("file_a", "file_b", size(F.theta_intersection("a", "b")).alias("shared"),
                       size(F.theta_difference("a", "b")).alias("only_a"), size(F.theta_difference("b", "a")).alias("only_b"))
