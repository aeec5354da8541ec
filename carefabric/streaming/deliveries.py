"""Continuous ingest of registry delivery lines.

Lines arrive as files in a folder.  Each micro-batch is classified exactly as
the batch ingest does, and its accepted facility records, accepted
geolocation records, quarantined lines and per-(delivery, record type)
counts are written to tables under ``out_dir``, in a folder named after the
batch id.  A replayed batch (after a crash between writing and committing)
overwrites its own folder, and the checkpoint records which input files were
consumed, so a restart loses and repeats no line.  Late lines, including a
whole older file arriving after newer ones, are simply counted in the batch
they arrive in; totals are sums over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.sources import registry_text as rt
from carefabric.sources.tables import SCHEMAS

OUTPUTS = ("facilities", "geolocations", "quarantine", "counts")


def lines_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["registry_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("delivery", "record_type").agg(
        F.count_if(F.col("accepted")).alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"))


def _writer(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A file may be one split for Spark; its lines are parsed on all cores.
        batch = batch.repartition("line_id").persist()
        tag = f"batch={batch_id}"
        rt.accepted_facilities(batch).write.mode("overwrite").parquet(f"{out_dir}/facilities/{tag}")
        rt.accepted_geolocations(batch).write.mode("overwrite").parquet(f"{out_dir}/geolocations/{tag}")
        rt.quarantine(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{tag}")
        batch_counts(rt.classify_lines(batch)).write.mode("overwrite").parquet(f"{out_dir}/counts/{tag}")
        batch.unpersist()
    return write_batch


def start_delivery_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the ingest; with ``available_now`` it stops once every present file is consumed."""
    writer = stream.writeStream.foreachBatch(_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and rejected line totals per delivery and record type over all batches."""
    counts = spark.read.parquet(f"{out_dir}/counts")
    return counts.groupBy("delivery", "record_type").agg(
        F.sum("accepted_lines").alias("accepted_lines"), F.sum("rejected_lines").alias("rejected_lines"))


def run_delivery_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Consume every line file present in ``source_dir`` and return the totals."""
    q = start_delivery_ingest(lines_stream(spark, source_dir, files_per_batch), out_dir, checkpoint)
    q.awaitTermination()
    return delivery_totals(spark, out_dir)
