"""Small hand-made roster, registry and geolocation tables shared by document tests."""

from carefabric.sources.tables import FACILITY_FIELDS, SCHEMAS

SNAP = "etalab-cs1100507-stock-20181011-0450.csv"


def roster_rows():
    # Invented groups: a label with '&', a padded number, a repeated row and an '_' code.
    return [
        (10, "Région A", "vallée & co", "ABC_01", "100000001", None, "ENTITE UN", None, None),
        (20, "Région A", "Other", "ABC_01", "100000002 ", None, "ENTITE DEUX", None, None),
        (30, "Région A", "vallée & co", "ABC_01", "100000001", None, "ENTITE UN", None, None),
        (40, None, "Solo", "XYZ-02", "200000001", None, "SOLO", None, None),
        (50, "R", "Nothing", None, "300000001", None, "NO CODE", None, None),
        (60, "R", "Solo", "XYZ-02", None, None, "NO FINESS", None, None),
    ]


def facility(line_no, nofinesset, nofinessej, **fields):
    values = {f: None for f in FACILITY_FIELDS}
    values.update(structureet="structureet", nofinesset=nofinesset, nofinessej=nofinessej, rs=f"SITE {line_no}")
    values.update(fields)
    return (line_no, SNAP, *[values[f] for f in FACILITY_FIELDS])


def build_tables(spark):
    roster = spark.createDataFrame(roster_rows(), SCHEMAS["ght_roster"])
    fac = spark.createDataFrame([
        facility(1, "010000001", "100000001", codeape="8610Z", categetab="355", libcategetab="C.H.",
                 numvoie="2", voie="DU PARC", compvoie="B", ligneacheminement="87042 LIMOGES CEDEX 1",
                 siret="NA", dateouv="1990-01-01", datemaj="2018-01-01"),
        facility(2, "010000002", "100000001"),
        facility(3, "010000003", "100000002"),
        facility(4, "020000001", "200000001", siret="12345678901234"),
    ], SCHEMAS["registry_facilities"])
    geo = spark.createDataFrame([
        (101, SNAP, "geolocalisation", "010000001", 700000.0, 6600000.0, "1,LAMBERT_93", None),
        (102, SNAP, "geolocalisation", "010000001", 1.0, 1.0, "1,LAMBERT_93", None),
        (103, SNAP, "geolocalisation", "020000001", 500000.0, 1600000.0, "1,UTM_N20", None),
    ], SCHEMAS["registry_geo"])
    return roster, fac, geo
