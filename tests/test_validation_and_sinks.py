"""Document verdicts and the exact-name file writer."""

import os
import tempfile

from pyspark.sql import functions as F

from carefabric.operators.flattening import bundle_entries
from carefabric.operators.validation import KNOWN_ELEMENTS, document_is_valid, validate_documents, validation_summary
from carefabric.plans.documents import bundles_to_xml

GOOD = ('<?xml version="1.0" encoding="UTF-8"?>\n<Bundle xmlns="http://hl7.org/fhir"><type value="document"/>'
        '<!--Entry count = 1--><entry><resource><Organization><id value="ght-A-1"/><text>'
        '<div xmlns="http://www.w3.org/1999/xhtml">x &amp; y</div></text></Organization></resource></entry></Bundle>')


def test_document_rules():
    assert document_is_valid(GOOD)
    assert not document_is_valid(GOOD.replace("ght-A-1", "ght_A_1"))
    assert not document_is_valid(GOOD.replace("x &amp; y", "x & y"))
    assert not document_is_valid(GOOD[:120])
    assert not document_is_valid(GOOD.replace("<type", "<kind").replace("</type>", "</kind>"))
    assert not document_is_valid(GOOD.replace('xmlns="http://hl7.org/fhir"', ""))
    assert not document_is_valid(None)


def test_summary_counts_failures_without_stopping(spark):
    files = spark.createDataFrame([(1, "a.xml", GOOD), (2, "b.xml", GOOD[:50]), (3, "c.xml", "not xml")],
                                  "file_id long, path string, content string")
    row = validation_summary(validate_documents(files)).first()
    assert (row["total"], row["ok"], row["ko"], row["message"]) == (3, 1, 2, "Total 3 : OK=1 / KO=2")


def test_names_and_ids_are_parameters():
    assert document_is_valid(GOOD.replace("ght-A-1", "ght_A_1"), id_pattern=r"\w+(-\w+)*")
    assert not document_is_valid(GOOD, id_pattern=r"\d+")
    assert document_is_valid(GOOD.replace("<type", "<kind"), KNOWN_ELEMENTS | {"kind"})
    assert not document_is_valid(GOOD, KNOWN_ELEMENTS - {"text"})


def test_own_bundles_pass_with_the_defaults(spark, small):
    files = bundles_to_xml(spark, small).select(F.xxhash64("ght_code").alias("file_id"), F.col("ght_code").alias("path"), F.col("xml").alias("content"))
    row = validation_summary(validate_documents(files)).first()
    assert row["total"] > 10 and row["ko"] == 0


def test_text_with_another_declared_encoding_keeps_its_accents():
    for encoding in ("UTF-8", "ISO-8859-1", "UTF-16"):
        content = (f'<?xml version="1.0" encoding="{encoding}"?><Bundle xmlns="http://hl7.org/fhir"><entry><resource><Location><name value="Santé"/>'
                   '<position><longitude value="1_0"/><latitude value=" 4.5e1 "/></position></Location></resource></entry></Bundle>')
        reason, [row] = bundle_entries(content)
        assert reason is None and (row["name"], row["longitude"], row["latitude"]) == ("Santé", None, 45.0)
        assert document_is_valid(content)
