"""Decoding, routing and parsing of raw registry lines built here."""

from carefabric.sources import registry_text as rt
from carefabric.sources.tables import SCHEMAS


def lines(spark, raw):
    rows = [(i + 1, "etalab-cs1100507-stock-20190101-0100.csv", i + 1, b, None) for i, b in enumerate(raw)]
    return spark.createDataFrame(rows, SCHEMAS["registry_lines"])


def facility_line(key=b"010000001", rs=b"H\xc9PITAL"):
    fields = [b"structureet", key, b"750000001", rs] + [b""] * 28
    return b";".join(fields)


def test_decoding_and_routing(spark):
    raw = [b"finess;etalab;107;2019-01-01", facility_line() + b"\r", b"", b"STRUCTUREET;x",
           b"geolocalisation;010000001;700000.0;6600000.0;1,LAMBERT_93;2019-01-01"]
    got = rt.split_records(lines(spark, raw)).orderBy("line_id").collect()
    assert [r["record_type"] for r in got] == ["structureet", "geolocalisation"]
    assert got[0]["text"].split(";")[3] == "HÉPITAL"
    assert not got[0]["text"].endswith("\r")


def test_quoted_fields_and_reasons(spark):
    quoted = facility_line(rs=b'"A;B ""C"""')
    raw = [quoted, facility_line(key=b""), b"structureet;1;2;3", facility_line() + b";extra", b"header",
           b"geolocalisation;010000001;abc;;src;d"]
    df = lines(spark, raw)
    reasons = [r["reason"] for r in rt.ingest(df).orderBy("line_id").collect()]
    assert reasons == [None, "missing_key", "field_count", "field_count", "unknown_type", None]
    fac = rt.parse_facilities(rt.split_records(df)).orderBy("line_id").collect()
    assert fac[0]["rs"] == 'A;B "C"'
    assert fac[2]["rs"] == "3" and fac[2]["numuai"] is None
    assert len(fac) == 3  # the line with 33 fields is dropped
    geo = rt.parse_geolocations(rt.split_records(df)).collect()[0]
    assert geo["coordxet"] is None and geo["coordyet"] is None and geo["nofinesset"] == "010000001"
