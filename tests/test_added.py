"""Checks for the size report, geolocation moves and department coverage against direct computations."""

import math
from carefabric.operators import documents as doc
from carefabric.operators import registry as reg
from carefabric.operators import resources as res
from carefabric.sources.tables import FACILITY_FIELDS, ROSTER_FIELDS, SCHEMAS


def test_size_report_matches_documents(tables):
    roster, fac, geo = tables
    resources = res.with_json(res.resource_table(res.build_layout(roster, fac, geo)))
    pieces = doc.bundle_pieces(resources, chunk_size=3)
    report = {r["ght_code"]: r for r in doc.bundle_size_report(pieces).collect()}
    docs = {r["ght_code"]: r for r in doc.documents_from_pieces(pieces).collect()}
    for code, d in docs.items():
        assert report[code]["json_bytes"] == len(d["json"].encode("utf-8"))
        assert report[code]["xml_bytes"] == len(d["xml"].encode("utf-8"))
        assert report[code]["entry_count"] == d["entry_count"]
        assert report[code]["n_chunks"] == math.ceil(d["entry_count"] / 3)


def test_department_coverage(spark):
    def roster_row(row_no, code, finess):
        values = dict.fromkeys(ROSTER_FIELDS)
        values.update(ght_code=code, finess=finess)
        return (row_no, *[values[f] for f in ROSTER_FIELDS])

    def fac_row(line_no, key, ej, dept, label):
        values = dict.fromkeys(FACILITY_FIELDS)
        values.update(nofinesset=key, nofinessej=ej, departement=dept, libdepartement=label)
        return (line_no, "stock.csv", *[values[f] for f in FACILITY_FIELDS])

    # E1 sits on two coded rows; E3 only on a row without a group code.
    roster = spark.createDataFrame([roster_row(1, "G1", "E1"), roster_row(2, "G2", "E1"),
                                    roster_row(3, None, "E3")], SCHEMAS["ght_roster"])
    facilities = spark.createDataFrame([
        fac_row(1, "A", "E1", "01", "AIN"),
        fac_row(2, "B", "E2", "01", "AIN"),
        fac_row(3, "B", "E1", "02", "AISNE"),   # last line of B moves it to 02; B is covered
        fac_row(4, "C", "E3", "02", "AISNE"),
        fac_row(5, "D", "E1", "NA", None),      # missing department
        fac_row(6, "D", "E1", "NA", None),      # repeated line
        fac_row(7, None, "E1", "01", "AIN"),    # no facility number
    ], SCHEMAS["registry_facilities"])
    got = {r["departement"]: (r["libdepartement"], r["n_facilities"], r["n_in_bundles"], r["share"])
           for r in reg.department_coverage(roster, facilities).collect()}
    assert got == {"01": ("AIN", 1, 1, 1.0), "02": ("AISNE", 2, 1, 0.5), None: (None, 1, 1, 1.0)}
