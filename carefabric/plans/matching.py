"""Which hospital serves a facility, which facilities share a site, and which registry entity a roster row may mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions.fhir import city, postal_code
from carefabric.functions.text import strip_ws
from carefabric.operators.campuses import campuses
from carefabric.operators.matching import most_similar_names, name_words, nearest_points
from carefabric.operators.registry import first_geolocations
from carefabric.session import materialize
from carefabric.sources.tables import read_table

HOSPITAL_CATEGORIES = ("101", "355")


def nearest_group_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """For every facility outside the groups, the nearest hospital that belongs to one, with its distance."""
    roster, facilities, geo = (read_table(spark, folder, t) for t in ("ght_roster", "registry_facilities", "registry_geo"))
    held = roster.filter("ght_code is not null and finess is not null").groupBy(F.col("finess").alias("nofinessej")).agg(F.min("ght_code").alias("ght_code"))
    owned = facilities.select("nofinesset", "nofinessej", "categetab").join(held, "nofinessej", "left")
    by_number = owned.groupBy("nofinesset").agg(
        F.min("ght_code").alias("any_group"), F.min(F.when(F.col("categetab").isin(*HOSPITAL_CATEGORIES), F.col("ght_code"))).alias("ght_code"))
    infinite = lambda c: F.isnan(c) | (F.abs(c) == float("inf"))
    usable = F.contains("sourcecoordet", F.lit("LAMBERT_93")) & ~infinite("coordxet") & ~infinite("coordyet")
    points = first_geolocations(geo).filter(usable).select("nofinesset", F.col("coordxet").alias("x"), F.col("coordyet").alias("y"))
    placed = materialize(by_number.join(points, "nofinesset"), "placed-facilities")
    hospitals = placed.filter("ght_code is not null").select(F.col("nofinesset").alias("target"), "x", "y", "ght_code")
    outside = placed.filter("any_group is null").select("nofinesset", "x", "y")
    nearest = nearest_points(outside, hospitals.drop("ght_code")).join(hospitals.select("target", "ght_code"), "target")
    return outside.join(nearest, ["x", "y"]).select("nofinesset", F.col("target").alias("hospital"), "ght_code", F.col("distance").alias("distance_m"))


def facility_campuses(spark: SparkSession, folder: str, radius_m: float = 150.0, least: int = 4) -> DataFrame:
    """Facilities of a dense region grouped into campuses, to show which share a site."""
    first = first_geolocations(read_table(spark, folder, "urban_geo")).filter(F.contains("sourcecoordet", F.lit("LAMBERT_93")))
    points = first.select(F.col("nofinesset").alias("id"), F.col("coordxet").alias("x"), F.col("coordyet").alias("y"))
    return campuses(points, radius_m, least).withColumnRenamed("id", "nofinesset")


def facility_directory(facilities: DataFrame) -> DataFrame:
    """(id, line_no, name, street, town, postal) of each facility number's first record, to link other directories with."""
    first = facilities.groupBy(F.col("nofinesset").alias("id")).agg(
        F.min("line_no").alias("line_no"), F.min_by(F.struct("rs", "numvoie", "voie", "ligneacheminement"), "line_no").alias("v"))
    line = F.col("v.ligneacheminement")
    return first.select("id", "line_no", F.col("v.rs").alias("name"), F.concat_ws(" ", "v.numvoie", "v.voie").alias("street"),
                        city(line).alias("town"), postal_code(line).alias("postal"))


def suggest_entity_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For roster entities whose number the registry lacks, the registry entity with the most similar name."""
    roster, facilities = read_table(spark, folder, "ght_roster"), read_table(spark, folder, "registry_facilities")
    known = facilities.select(F.col("nofinessej").alias("key"), F.col("rs").alias("name")).distinct()
    coded = roster.filter("ght_code is not null and finess is not null")
    lost = coded.join(known.select("key").distinct(), strip_ws("finess") == F.col("key"), "left_anti")
    lost = materialize(lost.select("row_no", "finess", name_words(F.col("etablissement")).alias("words")), "unknown-entities")
    best = most_similar_names(lost, known.withColumn("words", name_words(F.col("name"))))
    return lost.join(best, "words").select("row_no", "finess", F.col("key").alias("suggested_finess"), F.col("name").alias("matched_name"), "similarity")


NEAREST_GROUP_HOSPITAL_SQL = """
WITH h AS (SELECT finess, min(ght_code) AS ght_code FROM ght_roster WHERE ght_code IS NOT NULL AND finess IS NOT NULL GROUP BY 1),
f AS (SELECT nofinesset, min(ght_code) AS any_group, min(ght_code) FILTER (WHERE categetab IN ('101', '355')) AS ght_code
      FROM registry_facilities LEFT JOIN h ON finess = nofinessej GROUP BY 1),
g AS (SELECT nofinesset, first(coordxet ORDER BY line_no) AS x, first(coordyet ORDER BY line_no) AS y,
             first(sourcecoordet ORDER BY line_no) AS s FROM registry_geo GROUP BY 1),
p AS (SELECT * FROM f JOIN g USING (nofinesset) WHERE contains(s, 'LAMBERT_93') AND isfinite(x) AND isfinite(y)),
d AS (SELECT o.nofinesset, t.nofinesset AS hospital, t.ght_code, sqrt((o.x - t.x) ** 2 + (o.y - t.y) ** 2) AS distance_m
      FROM p o, p t WHERE o.any_group IS NULL AND t.ght_code IS NOT NULL)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY nofinesset ORDER BY distance_m, hospital) = 1
"""

SUGGEST_ENTITY_MATCHES_SQL = r"""
WITH w AS (SELECT row_no, finess, list_distinct(regexp_extract_all(strip_accents(upper(etablissement)), '[\p{L}\p{Nd}]+')) AS a
           FROM ght_roster WHERE ght_code IS NOT NULL AND finess IS NOT NULL
             AND trim(finess) NOT IN (SELECT nofinessej FROM registry_facilities)),
k AS (SELECT DISTINCT nofinessej, rs, list_distinct(regexp_extract_all(strip_accents(upper(rs)), '[\p{L}\p{Nd}]+')) AS b FROM registry_facilities),
p AS (SELECT row_no, finess, nofinessej AS suggested_finess, rs AS matched_name,
             len(list_intersect(a, b)) AS s, len(a) + len(b) - s AS u FROM w, k)
SELECT row_no, finess, suggested_finess, matched_name, s / u AS similarity FROM p WHERE 10 * s >= 6 * u AND s > 0
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY s / u DESC, suggested_finess, matched_name) = 1
"""
