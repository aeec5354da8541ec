"""Reading files and published documents back, what a refresh changes, and files that cannot be written."""

import json
import os

from pyspark.sql import functions as F
from carefabric.operators.flattening import bundle_entries, parsed_bundles
from carefabric.plans import documents, resources
from carefabric.sources import registry_text as rt


def test_lines_are_numbered_in_file_order_however_they_are_split(spark, tmp_path):
    lines = [f"line {k} é;{'x' * (k % 50)}" for k in range(3000)]
    for part in range(3):
        (tmp_path / f"part-{part}.csv").write_bytes("".join(f"{t}\r\n" for t in lines[part * 1000:part * 1000 + 1000]).encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = rt.with_text(rt.read_lines(spark, str(tmp_path))).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["line_no"], r["text"]) for r in rows] == list(enumerate(lines))


def test_published_bundles_give_back_ids_and_order(spark, small):
    files = documents.bundles_to_xml(spark, small).select(F.xxhash64("ght_code").alias("file_id"), F.col("ght_code").alias("path"), F.col("xml").alias("content"))
    rows = parsed_bundles(files).select("path", F.explode("entries").alias("e")).select("path", "e.entry_pos", "e.id", "e.parent_id")
    parents = resources.union_resources(spark, small).select("ght_code", "id", "parent_id").distinct()
    order = resources.order_entries(spark, small).select("ght_code", "entry_pos", "id")
    assert {(r["path"], r["entry_pos"], r["id"]) for r in rows.collect()} == {tuple(r) for r in order.collect()}
    assert {(r["path"], r["id"], r["parent_id"]) for r in rows.collect()} == {tuple(r) for r in parents.collect()}


def test_odd_documents():
    """The documents are made up."""
    body = '<Bundle xmlns="http://hl7.org/fhir"><entry/><entry><resource><Location><id value="a"/><position><longitude value="x"/><latitude value="4.5"/></position></Location></resource></entry></Bundle>'
    reason, rows = bundle_entries(body)
    assert reason is None and [(r["entry_pos"], r["id"], r["longitude"], r["latitude"]) for r in rows] == [(1, "a", None, 4.5)]
    assert all(bundle_entries(text)[0] and not bundle_entries(text)[1] for text in (None, "", "<a", "<Bundle/>"))
