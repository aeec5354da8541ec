"""Facility search and file summaries, against reference SQL and exact counts."""

import math

from pyspark.sql import functions as F

from carefabric.operators import summaries


def test_overlaps_are_estimated_from_stored_summaries(spark, tmp_path):
    numbers = spark.range(90_000).select(F.col("id").cast("string").alias("nofinesset"), "id")
    part = lambda name, low, high: numbers.filter((F.col("id") >= low) & (F.col("id") < high)).select(F.lit(name).alias("file"), "nofinesset")
    table = str(tmp_path / "summaries")
    summaries.add_summaries(part("a", 0, 60_000).unionByName(part("a", 0, 10)).unionByName(part("b", 40_000, 90_000)), table)
    # A known file is not summarised again, whatever comes under its name.
    stored = summaries.add_summaries(part("a", 0, 5).unionByName(part("c", 0, 100)), table)
    assert stored.count() == 3
    found = {(r["file_a"], r["file_b"]): tuple(r)[2:] for r in summaries.shared_numbers(stored).collect()}
    exact = {("a", "b"): (20_000, 40_000, 30_000), ("a", "c"): (100, 59_900, 0), ("b", "c"): (0, 50_000, 100)}
    assert found.keys() == exact.keys()
    for pair, values in exact.items():
        assert all(abs(a - b) <= 0.05 * sum(values) and a >= 0 for a, b in zip(found[pair], values)), (pair, found[pair])
