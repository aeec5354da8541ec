"""Whole jobs over the smallest staged tables: files on disk equal the returned documents."""

import json
import os
import tempfile
import xml.etree.ElementTree as ET

from carefabric.plans import documents


def test_bundle_files_equal_documents_and_rerun_rewrites_them(spark, small):
    out = tempfile.mkdtemp(prefix="carefabric-bundles-")
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("kept")
    docs = {r["ght_code"]: r for r in documents.generate_group_bundles(spark, small, out_dir=out).collect()}
    for code, row in docs.items():
        with open(os.path.join(out, f"{code}.json"), encoding="utf-8") as fh:
            text = fh.read()
        assert text == row["json"]
        assert len(json.loads(text)["entry"]) == row["entry_count"]
        with open(os.path.join(out, f"{code}.xml"), encoding="utf-8") as fh:
            assert fh.read() == row["xml"]
        ET.fromstring(row["xml"].encode("utf-8"))
    first = {n: open(os.path.join(out, n), "rb").read() for n in os.listdir(out) if not n.startswith(".")}
    documents.generate_group_bundles(spark, small, out_dir=out).collect()
    second = {n: open(os.path.join(out, n), "rb").read() for n in os.listdir(out) if not n.startswith(".")}
    assert first == second
    assert second["notes.txt"] == b"kept"


def test_code_system_files(spark, small):
    out = tempfile.mkdtemp(prefix="carefabric-cs-")
    row = documents.build_activity_code_system(spark, small, out_dir=out).first()
    with open(os.path.join(out, "cs_ape.json"), encoding="utf-8") as fh:
        cs = json.loads(fh.read())
    assert len(cs["concept"]) == row["concept_count"] and cs["publisher"] == "ORG"
    assert open(os.path.join(out, "cs_ape.xml"), encoding="utf-8").read() == row["xml"]


def test_unknown_single_group_writes_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="carefabric-one-")
    assert documents.single_group_bundle(spark, small, code="AAA-99", out_dir=out).count() == 0
    assert [n for n in os.listdir(out) if not n.startswith(".")] == []


def test_single_group_equals_full_build(spark, small):
    out = tempfile.mkdtemp(prefix="carefabric-single-")
    one = documents.single_group_bundle(spark, small, out_dir=out).collect()
    assert len(one) == 1
    code = one[0]["ght_code"]
    full = {r["ght_code"]: r for r in documents.generate_group_bundles(spark, small, write=False).collect()}
    assert one[0].asDict() == full[code].asDict()
    assert sorted(os.listdir(out)) == sorted([f"{code}.json", f"{code}.xml"])
