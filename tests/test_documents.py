"""Bundles built from small hand-made tables: golden values, order and invariants."""

import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from carefabric.operators import documents as doc
from carefabric.operators import resources as res
from carefabric.sources.tables import SCHEMAS

FHIR = "{http://hl7.org/fhir}"


def build(tables, chunk=doc.DEFAULT_CHUNK):
    roster, fac, geo = tables
    resources = res.with_json(res.with_xml(res.resource_table(res.build_layout(roster, fac, geo))))
    return resources, {r["ght_code"]: r for r in doc.bundle_documents(resources, chunk).collect()}


def test_document_order_and_ids(tables):
    resources, docs = build(tables)
    bundle = json.loads(docs["ABC_01"]["json"])
    assert bundle["id"] == "bundle-ght-ABC-01" and bundle["type"] == "document"
    ids = [e["resource"]["id"] for e in bundle["entry"]]
    assert ids == ["ght-ABC-01", "100000001-0", "100000001-010000001", "100000001-010000001-loc",
                   "100000001-010000002", "100000002-1", "100000001-2", "100000001-010000001",
                   "100000001-010000001-loc", "100000001-010000002"]
    assert docs["ABC_01"]["entry_count"] == len(ids)
    xyz = json.loads(docs["XYZ-02"]["json"])
    assert [e["resource"]["id"] for e in xyz["entry"]] == [
        "ght-XYZ-02", "200000001-3", "200000001-020000001", "200000001-020000001-loc"]


def test_golden_fields(tables):
    _, docs = build(tables)
    entries = [e["resource"] for e in json.loads(docs["ABC_01"]["json"])["entry"]]
    group, entity, fac = entries[0], entries[1], entries[2]
    assert group["name"] == "GHT Vallée & co"
    assert group["text"]["div"] == ('<div xmlns="http://www.w3.org/1999/xhtml">GHT vallée &amp; co - Région Région A'
                                    ' - 3 établissements juridiques</div>')
    assert group["address"] == [{"state": "Région A"}]
    assert entity["partOf"] == {"reference": "Organization/ght-ABC-01"}
    assert entity["type"][0]["coding"][0]["code"] == "prov"
    assert fac["meta"] == {"lastUpdated": "2018-01-01T00:00:00Z"}
    assert fac["identifier"] == [{"use": "official", "system": "urn:fr-gouv-sante-finess:eg",
                                  "value": "010000001", "period": {"start": "1990-01-01"}}]
    assert [x["valueCoding"]["code"] for x in fac["extension"]] == ["8610Z", "355"]
    assert fac["address"] == [{"use": "work", "line": ["2 B DU PARC"], "city": "LIMOGES CEDEX 1",
                               "postalCode": "87042"}]
    assert fac["partOf"] == {"reference": "Organization/100000001-0"}
    loc = entries[3]
    assert loc["position"]["longitude"] == pytest.approx(3.0, abs=1e-9)
    assert loc["position"]["latitude"] == pytest.approx(46.5, abs=1e-9)
    bare = entries[4]
    assert bare["extension"] == [] and "address" not in bare and "meta" not in bare
    padded = entries[5]
    assert padded["id"] == "100000002-1"
    assert padded["text"]["div"].endswith("finess 100000002 </div>")


def test_xml_is_well_formed_and_ordered(tables):
    _, docs = build(tables)
    root = ET.fromstring(docs["ABC_01"]["xml"].encode("utf-8"))
    assert root.tag == FHIR + "Bundle"
    assert root[0].tag == FHIR + "type" and root[0].get("value") == "document"
    assert "Entry count = 10" in docs["ABC_01"]["xml"]
    org = root.find(f"{FHIR}entry/{FHIR}resource/{FHIR}Organization")
    assert [c.tag.replace(FHIR, "") for c in org] == ["id", "text", "identifier", "name", "address"]
    fac = root.findall(f"{FHIR}entry/{FHIR}resource/{FHIR}Organization")[1 + 1]
    assert [c.tag.replace(FHIR, "") for c in fac] == ["id", "meta", "text", "extension", "extension", "identifier",
                                                       "type", "name", "address", "partOf"]


def test_chunking_does_not_change_documents(tables):
    _, big = build(tables)
    _, tiny = build(tables, chunk=2)
    assert {k: (v["json"], v["xml"]) for k, v in big.items()} == {k: (v["json"], v["xml"]) for k, v in tiny.items()}


def test_parents_precede_children_and_counts_add_up(tables):
    resources, docs = build(tables)
    rows = resources.select("ght_code", "entry_pos", "id", "parent_id", "kind").collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["ght_code"], []).append(r)
    for code, items in by_group.items():
        items.sort(key=lambda r: r["entry_pos"])
        assert [r["entry_pos"] for r in items] == list(range(len(items)))
        seen = set()
        for r in items:
            assert r["parent_id"] is None or r["parent_id"] in seen
            seen.add(r["id"])
    xyz = by_group["XYZ-02"]
    n_ent = sum(r["kind"] == "legal_entity" for r in xyz)
    n_fac = sum(r["kind"] == "facility" for r in xyz)
    assert len(xyz) == 1 + n_ent + 2 * n_fac


def test_code_system_documents(spark):
    naf = spark.createDataFrame([
        (1, "1", "SECTION A", "Section", None, None), (2, "2", "01.11Z", "Culture & <élevage>", None, None),
        (3, "3", "01.11Z ", "padded", None, None), (4, "4", "01.12z", None, None, None), (5, "5", None, "x", None, None),
    ], SCHEMAS["naf_codes"])
    row = doc.code_system_documents(naf, publisher="ORG").first()
    assert row["concept_count"] == 2
    cs = json.loads(row["json"])
    assert cs["identifier"][0]["value"] == 0 and cs["experimental"] is True and cs["publisher"] == "ORG"
    assert cs["concept"] == [{"code": "01.11Z", "display": "Culture & <élevage>"}, {"code": "01.12z"}]
    root = ET.fromstring(row["xml"].encode("utf-8"))
    assert [c.find(FHIR + "code").get("value") for c in root] == ["01.11Z", "01.12z"]
    assert "Concept count = 2" in row["xml"]
    built = doc.build_code_system(naf).first()
    assert [c["code"] for c in built["concepts"]] == ["01.11Z", "01.12z"]


def test_assemble_bundles_lists_ids_in_order(tables):
    roster, fac, geo = tables
    r = res.resource_table(res.build_layout(roster, fac, geo))
    got = {row["ght_code"]: row for row in doc.assemble_bundles(r, chunk_size=3).collect()}
    assert got["XYZ-02"]["entry_kinds"] == ["group", "legal_entity", "facility", "location"]
    assert got["ABC_01"]["entry_ids"][0] == "ght-ABC-01" and len(got["ABC_01"]["entry_ids"]) == 10
    assert r.filter(F.col("ght_code").isNull()).count() == 0


def test_building_some_groups_equals_filtering_all(spark, tables):
    roster, fac, geo = tables
    full = res.resource_table(res.build_layout(roster, fac, geo)).filter(F.col("ght_code") == "ABC_01")
    codes = spark.createDataFrame([("ABC_01",)], "ght_code string")
    part = res.resource_table(res.build_layout(roster, fac, geo, codes=codes))
    cols = ["ght_code", "entry_pos", "kind", "id", "parent_id", "xml"]
    assert sorted(map(tuple, full.select(cols).collect())) == sorted(map(tuple, part.select(cols).collect()))


def test_pieces_are_measured_without_building_them(tables):
    resources, _ = build(tables)
    built = {(r["ght_code"], r["format"], r["piece"], r["n"]): len(r["text"].encode()) for r in doc.bundle_pieces(resources, 3).collect()}
    sizes = doc.piece_sizes(resources, 3)
    assert {(r["ght_code"], r["format"], r["piece"], r["n"]): r["n_bytes"] for r in sizes.collect()} == built
    assert "collect_list" not in sizes._jdf.queryExecution().toString()


def test_only_wanted_formats_are_built(tables):
    resources, _ = build(tables)
    rows = lambda pieces: sorted(map(tuple, pieces.collect()))
    wanted = doc.bundle_pieces(resources, 3, formats=("json",))
    assert rows(wanted) == rows(doc.bundle_pieces(resources, 3).filter("format = 'json'"))
    assert "<entry>" not in wanted._jdf.queryExecution().toString()
