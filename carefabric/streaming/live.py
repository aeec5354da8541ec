"""The current registry while deliveries arrive.

Spark keeps the newest record and the newest position of every facility number as keyed state.  The
time in a file's name decides, so files may come late, twice or in any order.  Each micro-batch
writes the numbers it touched, with what is newest now, to a folder of its own; a batch repeated
after a restart overwrites its folder.  Readers combine the starting registry with all written batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carefabric.functions.text import file_time
from carefabric.sources import registry_text as rt
from carefabric.sources.tables import FACILITY_FIELDS

_FACILITY = ["nofinessej", *(c for c in FACILITY_FIELDS if c not in ("nofinessej", "nofinesset"))]
_POSITION = ["coordxet", "coordyet", "sourcecoordet"]


def _record(source: str, line: Column, fields: list[str]) -> Column:
    """A record whose greatest value is the newest: by time, then line, then file."""
    return F.struct(file_time(source).alias("time"), line.alias("line"), F.col(source).alias("source"), *fields)


def _facility(source: str) -> Column:
    return _record(source, F.col("line_no"), _FACILITY)


def _position(source: str) -> Column:
    """Of several positions in one file the first counts."""
    return _record(source, -F.col("line_no"), _POSITION)


def newest(records: DataFrame) -> DataFrame:
    """The newest facility record and position per facility number."""
    return records.groupBy("nofinesset").agg(F.max("facility").alias("facility"), F.max("position").alias("position"))


def _both(facilities: DataFrame, positions: DataFrame, source: str) -> DataFrame:
    return (facilities.select("nofinesset", _facility(source).alias("facility"))
            .unionByName(positions.select("nofinesset", _position(source).alias("position")), allowMissingColumns=True))


def start_live_registry(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of delivery lines; with ``available_now`` it ends once every present file is read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    lines = lines.repartition("line_id")   # a file may be one split for Spark; its lines are parsed on all cores
    changes = newest(_both(rt.accepted_facilities(lines), rt.accepted_geolocations(lines), "delivery"))
    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_registry(stock: DataFrame, stock_geo: DataFrame, out_dir: str) -> DataFrame:
    """The newest record and position per facility number at this moment, also while the stream runs.

    One row per number, with its file (``source``), the registry's fields, coordinates and the file of
    these (``geo_source``).
    """
    spark = stock.sparkSession
    records = _both(stock, stock_geo, "snapshot")
    try:
        written = spark.read.parquet(out_dir).drop("batch")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):   # nothing has arrived yet
            raise
    else:
        records = records.unionByName(written)
    return newest(records).select("nofinesset", "facility.source", *(f"facility.{c}" for c in _FACILITY),
                                  *(f"position.{c}" for c in _POSITION), F.col("position.source").alias("geo_source"))
