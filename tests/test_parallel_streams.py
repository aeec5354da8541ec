"""Delivery files that are one split for Spark; the lines are made up."""

import datetime

import pytest

from carefabric.sources.tables import SCHEMAS
from carefabric.streaming.deliveries import lines_stream, start_delivery_ingest
from carefabric.streaming.live import start_live_registry


@pytest.fixture
def inbox(spark, tmp_path):
    now, name = datetime.datetime(2019, 6, 1), "etalab-cs-20190101-0400.csv"
    lines = [(k, name, k, bytearray(f"geolocalisation;n{k};1;1;s;2019-01-01".encode()), now) for k in range(200)]
    spark.createDataFrame(lines, SCHEMAS["registry_lines"]).coalesce(1).write.parquet(str(tmp_path / "in"))
    return str(tmp_path / "in")


def test_the_lines_of_one_file_are_ingested_by_many_tasks(spark, tmp_path, inbox):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")   # so few lines would be put together again
    try:
        start_delivery_ingest(lines_stream(spark, inbox), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    finally:
        spark.conf.set(merging, before)
    written = tmp_path / "out" / "geolocations" / "batch=0"
    assert len(list(written.glob("part-*"))) > 1 and spark.read.parquet(str(written)).count() == 200


def test_the_live_registry_parses_one_file_in_many_tasks(spark, tmp_path, inbox, capsys):
    query = start_live_registry(lines_stream(spark, inbox), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
