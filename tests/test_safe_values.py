"""Values survive the documents, and refreshed bundles hold what deliveries bring."""

import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from carefabric.functions.xml import number_element, value_element
from carefabric.plans import validation
from carefabric.plans import workbooks


def test_numbers_of_any_size_stay_plain_decimals(spark):
    numbers = [1e24, 1.5e-20, -2.25e9, 48.8566, 0.0, -0.5, 123456789.125]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", number_element("n", F.col("x")).alias("e")).collect()
    for r in rows:
        written = ET.fromstring(r["e"]).get("value")
        assert "E" not in written and float(written) == r["x"]
    missing = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double")
    assert {r["e"] for r in missing.select(number_element("n", F.col("x")).alias("e")).collect()} == {""}


def test_line_breaks_survive_and_control_characters_do_no_harm(spark):
    rows = spark.createDataFrame([("a\nb\tc\rd \x0b \"<&>",)], "t string").select(value_element("v", F.col("t")).alias("e"))
    assert ET.fromstring(rows.first()["e"]).get("value") == "a\nb\tc\rd � \"<&>"


def test_folder_with_other_encodings(spark, tmp_path):
    body = '<?xml version="1.0" encoding="{}"?><Bundle xmlns="http://hl7.org/fhir"><id value="a"/><name value="é"/></Bundle>'
    (tmp_path / "latin.xml").write_bytes(body.format("ISO-8859-1").encode("latin-1"))
    (tmp_path / "broken.xml").write_bytes(body.format("UTF-8").encode("latin-1"))
    verdicts, totals = validation.validate_folder(spark, str(tmp_path))
    assert {os.path.basename(r["path"]): r["valid"] for r in verdicts.collect()} == {"latin.xml": True, "broken.xml": False}
    assert totals.first()["message"] == "Total 2 : OK=1 / KO=1"
    strict, _ = validation.validate_folder(spark, str(tmp_path), frozenset({"Bundle"}))
    assert not any(r["valid"] for r in strict.collect())


def test_a_sixth_nomenclature_value_is_an_error(spark, monkeypatch):
    cells = spark.createDataFrame([("f", "s", 0, list("abcdef"), 5)], "path string, sheet string, local_row long, values array<string>, n_cols int")
    monkeypatch.setattr(workbooks.wb, "read_cells", lambda *a: cells)
    with pytest.raises(Exception, match="must have 5 columns"):
        workbooks.read_nomenclature(spark, "unused").collect()
