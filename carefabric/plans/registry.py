"""Registry jobs: joins with the roster, field builders and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.operators import registry as reg
from carefabric.operators.resources import build_layout
from carefabric.operators.roster import with_row_ordinal
from carefabric.sources.tables import FACILITY_FIELDS, read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def join_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each coded roster legal entity paired with every facility of that raw number."""
    ro = with_row_ordinal(_t(spark, folder, "ght_roster"))
    return reg.join_facilities(ro, _t(spark, folder, "registry_facilities")).select(
        "row_no", "ght_code", "finess", "line_no", "nofinesset")


def join_geolocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined facility with its first geolocation record and the number found."""
    ro = with_row_ordinal(_t(spark, folder, "ght_roster"))
    pairs = reg.join_facilities(ro, _t(spark, folder, "registry_facilities"))
    return reg.join_geolocations(pairs, _t(spark, folder, "registry_geo")).select(
        "row_no", "line_no", "nofinesset", "geo_line_no", "coordxet", "coordyet", "sourcecoordet", "geo_matches")


def reproject_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Every geolocation in degrees; Lambert-93 converted, other projections copied."""
    return reg.reproject_coordinates(_t(spark, folder, "registry_geo"))


def last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Instant text of each facility record's last update."""
    return _t(spark, folder, "registry_facilities").select(
        "line_no", fhir.last_updated(F.col("datemaj")).alias("last_updated"))


def coded_extensions(spark: SparkSession, folder: str,
                     extension_base: str = fhir.DEFAULT_EXTENSION_BASE) -> DataFrame:
    """Each facility's coded extensions in fixed order."""
    return _t(spark, folder, "registry_facilities").select(
        "line_no", fhir.coded_extensions(extension_base).alias("extensions"))


def identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's official identifiers: registry number, then SIRET when present."""
    return _t(spark, folder, "registry_facilities").select("line_no", fhir.facility_identifiers(
        F.col("nofinesset"), F.col("dateouv"), F.col("siret")).alias("identifiers"))


def address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's street line from number, type, complement and name."""
    return _t(spark, folder, "registry_facilities").select("line_no", fhir.address_line(
        F.col("numvoie"), F.col("typvoie"), F.col("compvoie"), F.col("voie")).alias("line"))


def split_postal_line(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code and city of each facility's postal line."""
    line = F.col("ligneacheminement")
    return _t(spark, folder, "registry_facilities").select(
        "line_no", fhir.postal_code(line).alias("postal_code"), fhir.city(line).alias("city"))


def registry_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and distinct present values of each of the 32 facility fields."""
    return reg.registry_field_profile(_t(spark, folder, "registry_facilities"))


def duplicate_facility_records(spark: SparkSession, folder: str) -> DataFrame:
    """Facility numbers recorded on more than one line of the stock."""
    return reg.duplicate_facility_records(_t(spark, folder, "registry_facilities"))


def duplicate_geolocations(spark: SparkSession, folder: str) -> DataFrame:
    """Facility numbers with several geolocation records."""
    return reg.duplicate_geolocations(_t(spark, folder, "registry_geo"))


def unmatched_geolocations(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation records of facility numbers absent from the stock."""
    return reg.unmatched_geolocations(_t(spark, folder, "registry_geo"), _t(spark, folder, "registry_facilities"))


def non_lambert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Unprojected geolocations counted by the projection their source names."""
    return reg.non_lambert_points(_t(spark, folder, "registry_geo"))


def top_legal_entities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The legal entities with most facility records."""
    return reg.top_legal_entities(_t(spark, folder, "registry_facilities"), _t(spark, folder, "ght_roster"), k)


def facilities_without_location(spark: SparkSession, folder: str) -> DataFrame:
    """Group facilities that will get no usable map position, with the reason."""
    ro = with_row_ordinal(_t(spark, folder, "ght_roster"))
    pairs = reg.join_facilities(ro, _t(spark, folder, "registry_facilities"))
    geo = reg.join_geolocations(pairs, _t(spark, folder, "registry_geo"))
    reason = reg.location_problem(F.col("geo_matches"), F.col("sourcecoordet"), F.col("coordxet"), F.col("coordyet"))
    return geo.select("row_no", "line_no", "nofinesset", reason.alias("reason")).filter(F.col("reason").isNotNull())


def facilities_by_category_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's facilities broken down by registry category, with the usual label."""
    ro = with_row_ordinal(_t(spark, folder, "ght_roster"))
    pairs = reg.join_facilities(ro, _t(spark, folder, "registry_facilities"), ["categetab", "libcategetab"])
    per_label = pairs.groupBy("ght_code", "categetab", "libcategetab").agg(F.count(F.lit(1)).alias("n"))
    return per_label.groupBy("ght_code", "categetab").agg(
        F.sum("n").alias("n_facilities"),
        F.min_by("libcategetab", F.when(F.col("libcategetab").isNotNull(),
                                        F.struct((-F.col("n")).alias("n"), F.col("libcategetab")))).alias("label"),
    ).select("ght_code", "categetab", "label", "n_facilities")


def department_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each department's facilities that appear in some group bundle, to spot
    regions the roster misses."""
    return reg.department_coverage(_t(spark, folder, "ght_roster"), _t(spark, folder, "registry_facilities"))


def facilities_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Legal entities, facilities (with and without repeats) and locations of every group."""
    roster = _t(spark, folder, "ght_roster")
    lay = build_layout(roster, _t(spark, folder, "registry_facilities"), _t(spark, folder, "registry_geo"), place=False)
    groups = lay.groups.select("ght_code")
    ents = lay.entities.groupBy("ght_code").agg(F.count(F.lit(1)).alias("n_entities"))
    facs = lay.facilities.groupBy("ght_code").agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.count_distinct("nofinesset").alias("n_distinct_facilities"),
        F.sum(F.col("has_loc").cast("long")).alias("n_locations"))
    out = groups.join(ents, "ght_code", "left").join(facs, "ght_code", "left")
    return out.select("ght_code", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                    ["n_entities", "n_facilities", "n_distinct_facilities", "n_locations"]])


JOIN_FACILITIES_SQL = """
SELECT r.row_no, r.ght_code, r.finess, f.line_no, f.nofinesset
FROM ght_roster r JOIN registry_facilities f ON f.nofinessej = r.finess
WHERE r.ght_code IS NOT NULL AND r.finess IS NOT NULL
"""

JOIN_GEOLOCATIONS_SQL = """
WITH g AS (SELECT nofinesset, count(*) AS geo_matches, min(line_no) AS geo_line_no FROM registry_geo GROUP BY 1)
SELECT r.row_no, f.line_no, f.nofinesset, g.geo_line_no, x.coordxet, x.coordyet, x.sourcecoordet,
       coalesce(g.geo_matches, 0) AS geo_matches
FROM ght_roster r JOIN registry_facilities f ON f.nofinessej = r.finess
LEFT JOIN g ON g.nofinesset = f.nofinesset
LEFT JOIN registry_geo x ON x.line_no = g.geo_line_no
WHERE r.ght_code IS NOT NULL AND r.finess IS NOT NULL
"""

DUPLICATE_GEOLOCATIONS_SQL = """
SELECT nofinesset, count(*) AS n_rows,
       count(DISTINCT CASE WHEN coordxet IS NOT NULL AND coordyet IS NOT NULL AND NOT isnan(coordxet)
                            AND NOT isnan(coordyet) THEN (coordxet, coordyet) END) AS n_points,
       min(line_no) AS kept_line_no
FROM registry_geo GROUP BY nofinesset HAVING count(*) >= 2
"""

UNMATCHED_GEOLOCATIONS_SQL = """
SELECT line_no, nofinesset FROM registry_geo g
WHERE NOT EXISTS (SELECT 1 FROM registry_facilities f WHERE f.nofinesset = g.nofinesset)
"""

NON_LAMBERT_POINTS_SQL = """
SELECT CASE WHEN sourcecoordet IS NULL THEN NULL
            ELSE split_part(sourcecoordet, ',', len(string_split(sourcecoordet, ','))) END AS projection,
       count(*) AS n_rows
FROM registry_geo WHERE sourcecoordet IS NULL OR NOT contains(sourcecoordet, 'LAMBERT_93') GROUP BY 1
"""

TOP_LEGAL_ENTITIES_SQL = """
WITH c AS (SELECT nofinessej, count(*) AS n_facilities FROM registry_facilities GROUP BY 1
           ORDER BY n_facilities DESC, nofinessej LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n_facilities DESC, nofinessej) AS INTEGER) AS rank, nofinessej, n_facilities,
       EXISTS (SELECT 1 FROM ght_roster r WHERE r.finess = c.nofinessej) AS in_roster
FROM c
"""

SPLIT_POSTAL_LINE_SQL = """
SELECT line_no,
       CASE WHEN regexp_matches(ligneacheminement, '^[0-9]+\\s') THEN regexp_extract(ligneacheminement, '^([0-9]+)\\s', 1) END AS postal_code,
       CASE WHEN regexp_matches(ligneacheminement, '^[0-9]+\\s') THEN regexp_extract(ligneacheminement, '^[0-9]+\\s([^\\r\\n]*)', 1) END AS city
FROM registry_facilities
"""

_MISSING = "('NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a', '#N/A', '<NA>')"


def _present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_MISSING} THEN NULL ELSE {c} END"


LAST_UPDATED_SQL = f"""
SELECT line_no, {_present_sql('datemaj')} || 'T00:00:00Z' AS last_updated FROM registry_facilities
"""

ADDRESS_LINES_SQL = f"""
SELECT line_no, nullif(concat_ws(' ', {_present_sql('numvoie')}, {_present_sql('typvoie')},
                                 {_present_sql('compvoie')}, {_present_sql('voie')}), '') AS line
FROM registry_facilities
"""

DUPLICATE_FACILITY_RECORDS_SQL = f"""
SELECT nofinesset, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(DISTINCT ({', '.join(FACILITY_FIELDS)})) = 1 AS identical
FROM registry_facilities GROUP BY nofinesset HAVING count(*) >= 2
"""

REGISTRY_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, CAST({pos} AS INTEGER) AS field_pos, count(*) AS n_rows, "
    f"count(*) - count({_present_sql(name)}) AS n_missing, count(DISTINCT {_present_sql(name)}) AS n_distinct "
    f"FROM registry_facilities"
    for pos, name in enumerate(FACILITY_FIELDS, start=1))

_GEO_PAIRS_CTE = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster),
g AS (SELECT nofinesset, count(*) AS geo_matches, min(line_no) AS geo_line_no FROM registry_geo GROUP BY 1),
p AS (SELECT r.row_no, r.ght_code, f.line_no, f.nofinesset, f.categetab, f.libcategetab,
             coalesce(g.geo_matches, 0) AS geo_matches, x.coordxet, x.coordyet, x.sourcecoordet
      FROM r JOIN registry_facilities f ON f.nofinessej = r.finess
      LEFT JOIN g ON g.nofinesset = f.nofinesset LEFT JOIN registry_geo x ON x.line_no = g.geo_line_no
      WHERE r.ght_code IS NOT NULL AND r.finess IS NOT NULL)
"""

FACILITIES_WITHOUT_LOCATION_SQL = _GEO_PAIRS_CTE + """
SELECT row_no, line_no, nofinesset,
       CASE WHEN geo_matches = 0 THEN 'no_geolocation' WHEN sourcecoordet IS NULL THEN 'missing_source'
            ELSE 'missing_coordinates' END AS reason
FROM p WHERE geo_matches = 0 OR sourcecoordet IS NULL OR coordxet IS NULL OR coordyet IS NULL
          OR isnan(coordxet) OR isnan(coordyet)
"""

FACILITIES_PER_GROUP_SQL = _GEO_PAIRS_CTE + """
SELECT c.ght_code,
       (SELECT count(*) FROM r WHERE r.ght_code = c.ght_code AND r.finess IS NOT NULL) AS n_entities,
       (SELECT count(*) FROM p WHERE p.ght_code = c.ght_code) AS n_facilities,
       (SELECT count(DISTINCT nofinesset) FROM p WHERE p.ght_code = c.ght_code) AS n_distinct_facilities,
       (SELECT count(*) FROM p WHERE p.ght_code = c.ght_code AND geo_matches > 0) AS n_locations
FROM (SELECT DISTINCT ght_code FROM ght_roster WHERE ght_code IS NOT NULL) c
"""

FACILITIES_BY_CATEGORY_SQL = _GEO_PAIRS_CTE + """,
l AS (SELECT ght_code, categetab, libcategetab, count(*) AS n FROM p GROUP BY ALL)
SELECT ght_code, categetab,
       first(libcategetab ORDER BY n DESC, libcategetab) FILTER (WHERE libcategetab IS NOT NULL) AS label,
       sum(n) AS n_facilities
FROM l GROUP BY ght_code, categetab
"""

DEPARTMENT_COVERAGE_SQL = f"""
WITH d AS (SELECT nofinesset, line_no, {_present_sql("departement")} AS d, {_present_sql("libdepartement")} AS l
           FROM registry_facilities WHERE nofinesset IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nofinesset
                                 ORDER BY line_no DESC, coalesce(d, '') DESC, coalesce(l, '') DESC) AS k FROM d)
         WHERE k = 1),
c AS (SELECT DISTINCT nofinesset FROM registry_facilities
      WHERE nofinessej IN (SELECT finess FROM ght_roster WHERE ght_code IS NOT NULL AND finess IS NOT NULL))
SELECT last.d AS departement, min(last.l) AS libdepartement, count(*) AS n_facilities,
       count(c.nofinesset) AS n_in_bundles, count(c.nofinesset) / count(*) AS share
FROM last LEFT JOIN c ON c.nofinesset = last.nofinesset
GROUP BY last.d
"""
