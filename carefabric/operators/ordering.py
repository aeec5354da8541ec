"""Skew-safe running counts and ordinals.

A window partitioned by a key sends all of that key's rows to one task; a
legal entity or a group may hold a third of all rows.  Instead, rows are cut
into blocks of at most ``block_size`` consecutive order values.  One window
pass over (key, block) — never more than ``block_size`` rows — gives each
row's position inside its block and the block's total; a small window over
the block totals gives each block its offset.
The result is exact and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def exclusive_running_sums(df: DataFrame, partition_cols: list[str], order_col: str,
                           sums: dict[str, Column], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, per row, each weight summed over earlier rows of the same partition.

    ``order_col`` must be an integral column whose values are unique within a
    partition (a line or row number).  Null partition values form their own
    partition.  Each new column is a non-null long.
    """
    names = list(sums)
    # One key without nulls (a struct of nullable parts), so that joining the block offsets back is
    # a plain equi-join on what the rows are already partitioned by.
    tmp = df.withColumn("_key", F.struct(*partition_cols, F.floor(F.col(order_col) / F.lit(block_size)).alias("_blk")))
    for n in names:
        tmp = tmp.withColumn(f"_w_{n}", sums[n].cast("long"))

    # One shuffle by (partition, block): position inside the block and the block's total.
    in_block = Window.partitionBy("_key").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    whole_block = Window.partitionBy("_key")
    local = tmp.select("*", *[F.coalesce(F.sum(f"_w_{n}").over(in_block), F.lit(0)).alias(f"_l_{n}")
                              for n in names],
                       *[F.sum(f"_w_{n}").over(whole_block).alias(f"_t_{n}") for n in names])
    # Block totals are already partitioned by the key; only this small table moves again.
    per_block = local.groupBy("_key").agg(*[F.max(f"_t_{n}").alias(f"_b_{n}") for n in names])
    before_block = Window.partitionBy(*[F.col("_key")[c] for c in partition_cols]).orderBy(F.col("_key")["_blk"]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select(
        F.col("_key").alias("_at"),
        *[F.coalesce(F.sum(f"_b_{n}").over(before_block), F.lit(0)).alias(f"_o_{n}") for n in names])
    joined = local.join(offsets, F.col("_key") == F.col("_at"), "inner")
    return joined.select(*[local[c] for c in df.columns],
                         *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in names])


def with_ordinal(df: DataFrame, order_col: str, name: str = "row_ord",
                 partition_cols: list[str] | None = None,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """0-based dense position by ``order_col`` (unique), over the whole table or per partition."""
    return exclusive_running_sums(df, partition_cols or [], order_col, {name: F.lit(1)}, block_size)
