"""Choose input files from a listing of local caches.

In each folder the roster workbook is taken by exact name, and the registry
stock by name prefix: the smallest matching name by default (the oldest
snapshot), or the largest with ``latest``.
Modification times and sizes play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROSTER_NAME = "ght_liste.xlsx"
REGISTRY_PREFIX = "etalab-cs1100507-stock"


def select_snapshot(inventory: DataFrame, roster_name: str = ROSTER_NAME,
                    registry_prefix: str = REGISTRY_PREFIX, latest: bool = False) -> DataFrame:
    name = F.col("name")
    reg = F.when(F.startswith(name, F.lit(registry_prefix)), name)
    pick = F.max(reg) if latest else F.min(reg)
    return inventory.groupBy("dir").agg(
        F.max(F.when(name == F.lit(roster_name), name)).alias("roster_name"),
        pick.alias("registry_name"))


def list_files(spark, folder: str) -> DataFrame:
    """The same listing built from a real folder tree (path, dir, name, size, modified)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    return files.select("path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
                        F.substring_index("path", "/", -1).alias("name"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified"))
