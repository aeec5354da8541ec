"""Jobs over real folders: cache listings, XML validation of files, the printed group list."""

import os
import tempfile

from carefabric.plans import roster, validation
from carefabric.sources import inventory

GOOD = ('<?xml version="1.0" encoding="UTF-8"?>\n<Bundle xmlns="http://hl7.org/fhir"><type value="document"/>'
        '<entry><resource><Organization><id value="ght-A-1"/></Organization></resource></entry></Bundle>')


def test_listing_a_cache_folder_picks_files(spark):
    root = tempfile.mkdtemp(prefix="carefabric-cache-")
    for d, names in {"a": ["ght_liste.xlsx", "etalab-cs1100507-stock-20190101-0100.csv",
                           "etalab-cs1100507-stock-20180101-0100.csv", "notes.txt"],
                     "b": ["ght_liste_old.xlsx", "ETALAB-cs1100507-stock-20170101-0100.csv"]}.items():
        os.makedirs(os.path.join(root, d))
        for n in names:
            with open(os.path.join(root, d, n), "w") as fh:
                fh.write("x")
    listing = inventory.list_files(spark, root)
    got = {os.path.basename(r["dir"]): (r["roster_name"], r["registry_name"])
           for r in inventory.select_snapshot(listing).collect()}
    assert got == {"a": ("ght_liste.xlsx", "etalab-cs1100507-stock-20180101-0100.csv"), "b": (None, None)}
    latest = {os.path.basename(r["dir"]): r["registry_name"]
              for r in inventory.select_snapshot(listing, latest=True).collect()}
    assert latest["a"] == "etalab-cs1100507-stock-20190101-0100.csv"


def test_validating_a_folder_reads_files_whole(spark):
    folder = tempfile.mkdtemp(prefix="carefabric-xml-")
    # Made-up documents: one valid, one truncated, one with an id holding '_'.
    docs = {"ok.xml": GOOD, "cut.xml": GOOD[:90], "bad_id.xml": GOOD.replace("ght-A-1", "ght_A_1"), "skip.txt": "x"}
    for name, text in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    verdicts, summary = validation.validate_folder(spark, folder)
    assert {os.path.basename(r["path"]): r["valid"] for r in verdicts.collect()} == {
        "ok.xml": True, "cut.xml": False, "bad_id.xml": False}
    assert summary.first()["message"] == "Total 3 : OK=1 / KO=2"


def test_printed_listing_follows_line_order(spark, small, capsys):
    roster.print_group_list(spark, small)
    printed = capsys.readouterr().out.splitlines()
    expected = [r["line"] for r in roster.list_groups(spark, small).orderBy("line_ord").collect()]
    assert printed == expected and all(" : " in line for line in printed)
