"""Column builders against hand-computed values, including odd inputs."""

import math

from pyspark.sql import functions as F

from carefabric.functions import fhir, geo
from carefabric.functions.text import capitalise_first, present, strip_ws, xml_escape_text
from carefabric.functions.xml import plain_decimal
from carefabric.operators.roster import group_display_name


def one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_group_name_capitalises_first_character_only(spark):
    assert one(spark, group_display_name, "Savoie Belley") == "GHT Savoie belley"
    assert one(spark, group_display_name, "la vallée & co") == "GHT La vallée & co"
    assert one(spark, group_display_name, "Bresse Haut-Bugey") == "GHT Bresse haut-bugey"
    assert one(spark, group_display_name, " 1abc") == "GHT  1abc"
    assert one(spark, capitalise_first, "ÉCOLE") == "École"


def test_strip_removes_any_white_space(spark):
    assert one(spark, strip_ws, " \t750999999  ") == "750999999"
    assert one(spark, strip_ws, "12 34") == "12 34"


def test_missing_value_tokens(spark):
    for token in ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None", "n/a", "#N/A", "<NA>"]:
        assert one(spark, present, token) is False
    assert one(spark, present, "0") is True
    assert one(spark, present, None) is None or one(spark, present, None) is False


def test_postal_line_split(spark):
    cases = {
        "87042 LIMOGES CEDEX 1": ("87042", "LIMOGES CEDEX 1"),
        "75004  PARIS": ("75004", " PARIS"),
        "BP 12 VILLE": (None, None),
        "12345": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: (r["pc"], r["city"]) for r in
           df.select("line", fhir.postal_code(F.col("line")).alias("pc"), fhir.city(F.col("line")).alias("city")).collect()}
    assert got == cases


def test_address_line_skips_missing_parts(spark):
    df = spark.createDataFrame([("2", None, "B", "DU PARC"), ("NA", "", None, None), ("5", "AV", None, "X")],
                               "n string, t string, c string, v string")
    got = [r["l"] for r in df.select(fhir.address_line(F.col("n"), F.col("t"), F.col("c"), F.col("v")).alias("l")).collect()]
    assert got == ["2 B DU PARC", None, "5 AV X"]


def test_escaping_happens_once(spark):
    assert one(spark, xml_escape_text, "a & b < c > d &amp;") == "a &amp; b &lt; c &gt; d &amp;amp;"


def forward_lambert93(lon, lat):
    """Forward Lambert-93 from the same defining parameters, to check the inverse."""
    f = 1 / geo.INVERSE_FLATTENING
    e = math.sqrt(f * (2 - f))
    phi = math.radians(lat)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)
    rho = geo.CONE_C * t ** geo.CONE_N
    theta = geo.CONE_N * math.radians(lon - geo.CENTRAL_MERIDIAN)
    return geo.FALSE_EASTING + rho * math.sin(theta), geo.NORTHING_OF_APEX - rho * math.cos(theta)


def test_reprojection_origin_and_round_trip(spark):
    points = [(3.0, 46.5), (-4.5, 48.4), (7.7, 48.6), (9.4, 42.0), (0.0, 44.0), (-1.2, 43.3)]
    rows = [(*forward_lambert93(lon, lat), "1,GEOCODEUR,LAMBERT_93") for lon, lat in points]
    rows += [(700000.0, 6600000.0, "LAMBERT_93"), (500000.0, 1600000.0, "x,UTM_N20"),
             (1.0, 2.0, "Lambert_93"), (float("nan"), 1.0, "LAMBERT_93"), (1.0, 2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double, s string")
    lon, lat, rep = geo.to_position(F.col("x"), F.col("y"), F.col("s"))
    got = df.select(lon.alias("lon"), lat.alias("lat"), rep.alias("rep")).collect()
    for (elon, elat), r in zip(points, got):
        assert abs(r["lon"] - elon) < 1e-9 and abs(r["lat"] - elat) < 1e-9 and r["rep"] is True
    assert abs(got[6]["lon"] - 3) < 1e-12 and abs(got[6]["lat"] - 46.5) < 1e-12
    assert (got[7]["lon"], got[7]["lat"], got[7]["rep"]) == (500000.0, 1600000.0, False)
    assert (got[8]["lon"], got[8]["lat"], got[8]["rep"]) == (1.0, 2.0, False)
    assert (got[9]["lon"], got[9]["rep"]) == (None, None)
    assert (got[10]["lon"], got[10]["rep"]) == (None, None)


def test_plain_decimals_never_use_exponents(spark):
    df = spark.createDataFrame([(0.0005,), (-3.25,), (6600000.0,), (46.5,)], "x double")
    got = [r["s"] for r in df.select(plain_decimal(F.col("x")).alias("s")).collect()]
    assert got == ["0.0005", "-3.25", "6600000", "46.5"]


def test_scale_settings_size_partitions_from_input():
    from carefabric.session import scale_settings
    big = scale_settings(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    small = scale_settings(1 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
