"""Record versions as plain Parquet, one partition per source file.

A merge only appends what is new.  The current records or the history are aggregates over the table,
which come out the same for files added together, one by one, in any order or twice; so a merge
that failed halfway is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SOURCES_AT_ONCE = 16


def add_versions(versions: DataFrame, table: str) -> DataFrame:
    """Append versions (source, ...) to the table, and return all it holds."""
    conf, writers = versions.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    # A task meets few source files.  It writes their partitions side by side and need not sort all its rows first.
    conf.set(writers, SOURCES_AT_ONCE)
    try:
        versions.write.mode("append").partitionBy("source").parquet(table)
    finally:
        conf.set(writers, before)
    return versions.sparkSession.read.schema(versions.schema).parquet(table).select(versions.columns)
