"""Analytical jobs: sketches, clusters and position estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions.geo import to_position
from carefabric.operators import approx
from carefabric.operators import registry as reg
from carefabric.operators.graph import siret_clusters
from carefabric.operators.resources import build_layout, facility_fields
from carefabric.operators.roster import with_row_ordinal
from carefabric.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def approx_distinct_facilities_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct facilities per group, exact for small groups."""
    roster = _t(spark, folder, "ght_roster")
    pairs = reg.join_facilities(with_row_ordinal(roster), _t(spark, folder, "registry_facilities"))
    groups = roster.select("ght_code").where(F.col("ght_code").isNotNull()).distinct()
    return approx.approx_distinct_per_group(pairs, groups, "ght_code", "nofinesset")


def approx_department_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median longitude and latitude of projected facility positions per department."""
    pts = reg.reproject_coordinates(_t(spark, folder, "registry_geo")).filter(F.col("reprojected"))
    fac = _t(spark, folder, "registry_facilities").select("nofinesset", "departement")
    joined = pts.join(fac, "nofinesset")
    return approx.approx_medians(joined, "departement", ["longitude", "latitude"])


def facility_siret_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Facility numbers linked through shared SIRETs, as connected components."""
    return siret_clusters(_t(spark, folder, "registry_facilities"), spark)


def estimate_missing_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of located facilities of the same postal code, for facilities without one."""
    lay = build_layout(_t(spark, folder, "ght_roster"), _t(spark, folder, "registry_facilities"),
                       _t(spark, folder, "registry_geo"), place=False)
    fac = facility_fields(lay.facilities)
    longitude, latitude, reprojected = to_position(F.col("coordxet"), F.col("coordyet"), F.col("sourcecoordet"))
    basis = (fac.filter("has_loc").select("postal_code", longitude.alias("longitude"), latitude.alias("latitude"), reprojected.alias("reprojected"))
             .filter("longitude is not null and reprojected").groupBy("postal_code").agg(F.count(F.lit(1)).alias("n_basis"),
                                         F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude")))
    reason = reg.location_problem(F.col("geo_matches"), F.col("sourcecoordet"), F.col("coordxet"), F.col("coordyet"))
    targets = fac.filter(reason.isNotNull()).select("row_no", "line_no", "postal_code")
    out = targets.join(basis.filter(F.col("postal_code").isNotNull()), "postal_code", "left")
    return out.select("row_no", "line_no", "postal_code", F.coalesce("n_basis", F.lit(0)).alias("n_basis"),
                      "longitude", "latitude")


APPROX_DISTINCT_EXACT_SQL = """
SELECT g.ght_code, coalesce(count(DISTINCT f.nofinesset), 0) AS est_facilities
FROM (SELECT DISTINCT ght_code FROM ght_roster WHERE ght_code IS NOT NULL) g
LEFT JOIN ght_roster r ON r.ght_code = g.ght_code AND r.finess IS NOT NULL
LEFT JOIN registry_facilities f ON f.nofinessej = r.finess
GROUP BY g.ght_code
"""

APPROX_DISTINCT_FACILITIES_SQL = APPROX_DISTINCT_EXACT_SQL

FACILITY_SIRET_CLUSTERS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT nofinesset AS node, siret AS value FROM registry_facilities
  WHERE siret IS NOT NULL AND siret <> ''
    AND siret NOT IN ('NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a', '#N/A', '<NA>')),
link AS (SELECT DISTINCT a.node AS a, b.node AS b FROM m a JOIN m b ON a.value = b.value),
reach(node, other) AS (SELECT a, b FROM link UNION SELECT r.node, l.b FROM reach r JOIN link l ON l.a = r.other),
c AS (SELECT node, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY node)
SELECT node AS nofinesset, cluster_id, cluster_size FROM c WHERE cluster_size >= 2
"""
