"""Documents against a supplied schema; schema and documents are made up for the tests."""

import pytest

from carefabric.operators.schema_validation import validate_against_schema
from carefabric.plans.validation import validate_folder_against_schema

HEAD = '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema" xmlns="urn:ward" targetNamespace="urn:ward" elementFormDefault="qualified"'
WARD = f"""<?xml version="1.0" encoding="UTF-8"?>
{HEAD} xmlns:n="urn:note"><xs:include schemaLocation="parts/beds.xsd"/><xs:import namespace="urn:note" schemaLocation="note.xsd"/>
<xs:element name="ward"><xs:complexType><xs:sequence><xs:element name="name" type="xs:string"/><xs:element name="beds" type="beds"/>
<xs:element ref="n:note" minOccurs="0"/></xs:sequence></xs:complexType></xs:element></xs:schema>"""
BEDS = f'{HEAD}><xs:simpleType name="beds"><xs:restriction base="xs:integer"><xs:minInclusive value="1"/></xs:restriction></xs:simpleType></xs:schema>'
NOTE = ('<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema" targetNamespace="urn:note"><xs:element name="note" type="xs:string"/></xs:schema>')
GOOD = '<ward xmlns="urn:ward"><name>Santé</name><beds>4</beds><note xmlns="urn:note">x</note></ward>'
CASES = {
    "good": (GOOD, None), "comment": (GOOD.replace("<beds>", "<!-- x --><beds>"), None), "mark": ("﻿" + GOOD, None),
    "other encoding declared": ('<?xml version="1.0" encoding="ISO-8859-1"?>' + GOOD, None),
    "order": ('<ward xmlns="urn:ward"><beds>4</beds><name>a</name></ward>', "order"),
    "missing": ('<ward xmlns="urn:ward"><name>a</name></ward>', "order"), "value": (GOOD.replace(">4<", ">0<"), "order"),
    "twice": (GOOD.replace("<beds>4</beds>", "<beds>4</beds><beds>4</beds>"), "order"), "attribute": (GOOD.replace("<beds>", '<beds a="b">'), "order"),
    "unknown": (GOOD.replace("<beds>4</beds>", "<cots>4</cots>"), "element not in the schema: cots"),
    "namespace": (GOOD.replace("urn:ward", "urn:yard"), "order"), "text": (GOOD.replace("<beds>", "stray<beds>"), "order"),
    "cut off": (GOOD[:60], "not well-formed"), "ampersand": (GOOD.replace("Santé", "a & b"), "not well-formed"), "two roots": (GOOD + GOOD, "not well-formed"),
    "empty": ("", "not well-formed"), "null": (None, "no readable text"),
}


def schemas(spark, *rows):
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "schema_id int, path string, content string")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(name, text) for name, (text, _) in CASES.items()], "name string, content string")


def test_the_schema_decides(spark, documents):
    given = schemas(spark, ("ward.xsd", WARD), ("parts/beds.xsd", BEDS), ("note.xsd", NOTE), ("note.xsd", "<broken"), ("unused.xsd", "<broken"))
    found = {r["name"]: (r["valid"], r["reason"]) for r in validate_against_schema(documents, given, "ward.xsd").collect()}
    for name, (_, reason) in CASES.items():
        assert found[name][0] == (reason is None), name
        assert (found[name][1] or "").startswith(reason or ""), found[name]
        assert (found[name][1] is None) == (reason is None)


def test_another_schema_gives_other_verdicts(spark, documents):
    other = schemas(spark, ("ward.xsd", WARD.replace('name="name" type="xs:string"/>', 'name="name" type="xs:string" minOccurs="0"/>')),
                    ("parts/beds.xsd", BEDS.replace('value="1"', 'value="0"')), ("note.xsd", NOTE))
    valid = {r["name"] for r in validate_against_schema(documents, other, "ward.xsd").filter("valid").collect()}
    assert valid == {"good", "comment", "mark", "other encoding declared", "value"}


@pytest.mark.parametrize("rows", [[], [("ward.xsd", WARD)], [("ward.xsd", WARD[:300])], [("ward.xsd", None)]])
def test_every_document_fails_without_a_usable_schema(spark, documents, rows):
    judged = validate_against_schema(documents, schemas(spark, *rows), "ward.xsd").collect()
    assert len(judged) == len(CASES) and not any(r["valid"] for r in judged)
    assert all(r["reason"].startswith("unusable schema") for r in judged)


def test_folders_of_files(spark, tmp_path):
    (tmp_path / "xsd" / "parts").mkdir(parents=True)
    for path, text in {"ward.xsd": WARD, "parts/beds.xsd": BEDS, "note.xsd": NOTE}.items():
        (tmp_path / "xsd" / path).write_text(text)
    (tmp_path / "docs").mkdir()
    for encoding in ("utf-8", "iso-8859-1", "utf-16"):
        (tmp_path / "docs" / f"{encoding}.xml").write_bytes(f'<?xml version="1.0" encoding="{encoding}"?>{GOOD}'.encode(encoding))
    (tmp_path / "docs" / "bad.xml").write_bytes(b'<?xml version="1.0" encoding="klingon"?>' + GOOD.encode())
    verdicts, total = validate_folder_against_schema(spark, str(tmp_path / "docs"), str(tmp_path / "xsd"), "ward.xsd")
    assert total.first()["message"] == "Total 4 : OK=3 / KO=1"
    assert [r["reason"] for r in verdicts.filter("not valid").collect()] == ["no readable text"]
