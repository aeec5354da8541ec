"""Bounded-error estimates that combine map-side without shuffling raw values.

* Distinct facilities per group use Spark's HLL sketch (``hll_sketch_agg``,
  Apache DataSketches).  Below a few tens of thousands of values the sketch
  keeps exact coupon lists, so small groups come out exact; above, the
  relative standard error with ``lg_k = 16`` is about 0.4 %.
* Medians use ``percentile_approx``, whose rank error is at most
  ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16
MEDIAN_ACCURACY = 10000


def approx_distinct_per_group(pairs: DataFrame, groups: DataFrame, key: str, value: str) -> DataFrame:
    """Estimated distinct ``value`` per ``key``; keys of ``groups`` without pairs give 0."""
    est = (pairs.groupBy(key).agg(F.hll_sketch_agg(F.col(value), HLL_LG_K).alias("sk"))
           .select(key, F.hll_sketch_estimate("sk").alias("est")))
    return groups.join(est, key, "left").select(key, F.coalesce("est", F.lit(0)).cast("long").alias("est_facilities"))


def approx_medians(points: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Exact point count and approximate median of each column per key."""
    return points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        *[F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).alias(f"median_{c}") for c in cols])
