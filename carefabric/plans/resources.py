"""Resource jobs: ids, organisations, locations, hierarchy and document order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.functions.text import group_key, strip_ws
from carefabric.operators import resources as res
from carefabric.operators.graph import ancestors
from carefabric.operators.roster import entity_rows, with_row_ordinal
from carefabric.sources.tables import read_table


def layout(spark: SparkSession, folder: str, codes: DataFrame | None = None, store: bool = False,
           place: bool = True) -> res.Layout:
    """The document layout of every group, or only of the groups listed in ``codes``.

    With ``store``, placed facilities are kept as a table under the checkpoint folder.  Without
    ``place``, resources get no position in their document.
    """
    return res.build_layout(read_table(spark, folder, "ght_roster"),
                            read_table(spark, folder, "registry_facilities"),
                            read_table(spark, folder, "registry_geo"), codes=codes, store=store, place=place)


def group_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """One group Organization per group code."""
    return res.group_organizations(layout(spark, folder, place=False))


def legal_entity_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """One legal-entity Organization per coded roster row, linked to its group."""
    return res.legal_entity_organizations(layout(spark, folder, place=False))


def facility_organizations(spark: SparkSession, folder: str,
                           extension_base: str = fhir.DEFAULT_EXTENSION_BASE) -> DataFrame:
    """One facility Organization per roster/facility pair, flat."""
    fac = res.facility_fields(layout(spark, folder, place=False).facilities, extension_base)
    return fac.select("row_no", "line_no", "id", "name", "last_updated", "eg_value", "period_start", "siret",
                      F.transform("extensions", lambda e: e["code"]).alias("extension_codes"),
                      "address_line", "postal_code", "city", "part_of")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """One Location per joined facility that has a geolocation."""
    fac = res.facility_fields(layout(spark, folder, place=False).facilities)
    return res.location_fields(fac).select("row_no", "line_no", "id", "longitude", "latitude", "reprojected",
                                           "managing_organization")


def union_resources(spark: SparkSession, folder: str) -> DataFrame:
    """All group, legal-entity, facility and location resources of all groups."""
    return res.outline(layout(spark, folder, place=False)).select("ght_code", "kind", "id", "parent_id")


def order_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource numbered in its group's document order."""
    return res.outline(layout(spark, folder)).select("ght_code", "entry_pos", "kind", "id")


def group_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Organisations of each group and their parents, in document order, without locations.

    Positions are those of the documents less the locations placed before each organisation.
    """
    lay = layout(spark, folder)
    position = (F.col("entry_pos") - F.col("locs_before")).alias("entry_pos")
    groups = res.group_organizations(lay).select(
        "ght_code", F.lit(0).cast("long").alias("entry_pos"), F.lit("group").alias("kind"), "id", "name",
        F.lit(None).cast("string").alias("parent_id"))
    entities = lay.entities.select(
        "ght_code", position, F.lit("legal_entity").alias("kind"), "id", F.col("etablissement").alias("name"),
        group_key("ght_code").alias("parent_id"))
    facilities = lay.facilities.select(
        "ght_code", position, F.lit("facility").alias("kind"), F.concat(F.col("F"), F.lit("-"), F.col("nofinesset")).alias("id"),
        F.col("rs").alias("name"), F.col("entity_id").alias("parent_id"))
    return groups.unionByName(entities).unionByName(facilities)


def hierarchy_links(spark: SparkSession, folder: str) -> DataFrame:
    """Parent reference of every child resource."""
    r = res.outline(layout(spark, folder, place=False)).filter(F.col("parent_id").isNotNull())
    return r.select("ght_code", "kind", "id",
                    F.when(F.col("kind") == "location", F.lit("managingOrganization"))
                    .otherwise(F.lit("partOf")).alias("field"),
                    fhir.reference(F.col("parent_id")).alias("reference"))


def narratives(spark: SparkSession, folder: str) -> DataFrame:
    """XHTML narrative of every group, legal-entity and facility resource."""
    r = res.resource_table(layout(spark, folder, place=False)).filter(F.col("kind") != "location")
    return r.select("ght_code", "kind", "id", F.lit("generated").alias("status"),
                    F.col("resource.text.div").alias("div"))


def resource_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle, group, entity, facility and location ids of every coded row and its facilities.

    Rows with facilities come from an inner join, which adaptive execution can
    split when one legal entity holds a large share of the registry; rows
    without any facility come from an anti-join against the distinct legal
    entity numbers.  Together they equal a left join without its skew.
    """
    ro = with_row_ordinal(read_table(spark, folder, "ght_roster"))
    ent = entity_rows(ro).select("row_no", "row_ord", "ght_code", "finess", strip_ws("finess").alias("F"))
    fac = read_table(spark, folder, "registry_facilities").select("line_no", "nofinessej", "nofinesset")
    matched = ent.join(fac, ent["finess"] == fac["nofinessej"], "inner").select(
        "row_no", "row_ord", "ght_code", "F", "line_no", "nofinesset")
    held = fac.select(F.col("nofinessej").alias("held")).distinct()
    alone = ent.join(held, ent["finess"] == held["held"], "left_anti").select(
        "row_no", "row_ord", "ght_code", "F", F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("nofinesset"))
    j = matched.unionByName(alone)
    facility_id = F.when(F.col("line_no").isNotNull(), F.concat(F.col("F"), F.lit("-"), F.col("nofinesset")))
    return j.select(
        "row_no", "line_no", F.concat(F.lit("bundle-"), group_key("ght_code")).alias("bundle_id"),
        group_key("ght_code").alias("group_id"),
        F.concat(F.col("F"), F.lit("-"), F.col("row_ord").cast("string")).alias("entity_id"),
        facility_id.alias("facility_id"), F.concat(facility_id, F.lit("-loc")).alias("location_id"))


def hierarchy_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource's ancestors up to its group, with their distance."""
    edges = res.outline(layout(spark, folder, place=False)).select("ght_code", "id", "parent_id")
    return ancestors(edges, spark)


ORDER_ENTRIES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster),
g AS (SELECT nofinesset, count(*) AS n FROM registry_geo GROUP BY 1),
e AS (SELECT * FROM r WHERE ght_code IS NOT NULL AND finess IS NOT NULL),
p AS (SELECT e.ght_code, e.row_no, e.row_ord, trim(e.finess, ' ' || chr(9) || chr(10) || chr(13)) AS f,
             x.line_no, x.nofinesset, g.n IS NOT NULL AS has_loc
      FROM e JOIN registry_facilities x ON x.nofinessej = e.finess LEFT JOIN g ON g.nofinesset = x.nofinesset),
items AS (
  SELECT ght_code, 0 AS lvl, NULL::BIGINT AS row_no, NULL::BIGINT AS line_no, 'group' AS kind,
         'ght-' || replace(ght_code, '_', '-') AS id
  FROM (SELECT DISTINCT ght_code FROM r WHERE ght_code IS NOT NULL)
  UNION ALL
  SELECT ght_code, 1, row_no, NULL, 'legal_entity', trim(finess, ' ' || chr(9) || chr(10) || chr(13)) || '-' || row_ord FROM e
  UNION ALL
  SELECT ght_code, 2, row_no, line_no, 'facility', f || '-' || nofinesset FROM p
  UNION ALL
  SELECT ght_code, 3, row_no, line_no, 'location', f || '-' || nofinesset || '-loc' FROM p WHERE has_loc)
SELECT ght_code, row_number() OVER (PARTITION BY ght_code ORDER BY row_no NULLS FIRST, line_no NULLS FIRST, lvl) - 1
       AS entry_pos, kind, id
FROM items
"""

# Every resource with its parent, name and narrative, written independently of the Spark plan.
_RESOURCES_CTE = r"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord,
                  regexp_replace(finess, '^\s+|\s+$', '', 'g') AS f FROM ght_roster),
gs AS (SELECT ght_code, first(ght_libelle ORDER BY row_no) AS label, first(region ORDER BY row_no) AS region,
              count(*) AS n FROM r WHERE ght_code IS NOT NULL GROUP BY ght_code),
g AS (SELECT nofinesset, count(*) AS n FROM registry_geo GROUP BY 1),
e AS (SELECT * FROM r WHERE ght_code IS NOT NULL AND finess IS NOT NULL),
p AS (SELECT e.ght_code, e.row_no, e.row_ord, e.f, e.finess, x.line_no, x.nofinesset, x.rs,
             g.n IS NOT NULL AS has_loc
      FROM e JOIN registry_facilities x ON x.nofinessej = e.finess LEFT JOIN g ON g.nofinesset = x.nofinesset),
items AS (
  SELECT ght_code, 0 AS lvl, NULL::BIGINT AS row_no, NULL::BIGINT AS line_no, 'group' AS kind,
         'ght-' || replace(ght_code, '_', '-') AS id, NULL AS parent_id,
         'GHT ' || upper(substr(label, 1, 1)) || lower(substr(label, 2)) AS name,
         'GHT ' || label || ' - Région ' || region || ' - ' || n || ' établissements juridiques' AS t
  FROM gs
  UNION ALL
  SELECT ght_code, 1, row_no, NULL, 'legal_entity', f || '-' || row_ord, 'ght-' || replace(ght_code, '_', '-'),
         etablissement, 'Entité Juridique - finess ' || finess FROM e
  UNION ALL
  SELECT ght_code, 2, row_no, line_no, 'facility', f || '-' || nofinesset, f || '-' || row_ord, rs,
         'Entité Géographique - finess ' || finess FROM p
  UNION ALL
  SELECT ght_code, 3, row_no, line_no, 'location', f || '-' || nofinesset || '-loc', f || '-' || nofinesset,
         NULL, NULL FROM p WHERE has_loc),
res AS (SELECT *, '<div xmlns="http://www.w3.org/1999/xhtml">'
                  || replace(replace(replace(t, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</div>' AS div
        FROM items)
"""

UNION_RESOURCES_SQL = _RESOURCES_CTE + "SELECT ght_code, kind, id, parent_id FROM res"

HIERARCHY_LINKS_SQL = _RESOURCES_CTE + """
SELECT ght_code, kind, id, CASE WHEN kind = 'location' THEN 'managingOrganization' ELSE 'partOf' END AS field,
       'Organization/' || parent_id AS reference
FROM res WHERE parent_id IS NOT NULL
"""

NARRATIVES_SQL = _RESOURCES_CTE + """
SELECT ght_code, kind, id, 'generated' AS status, div FROM res WHERE kind <> 'location'
"""

GROUP_HIERARCHY_SQL = _RESOURCES_CTE + """
SELECT ght_code, row_number() OVER (PARTITION BY ght_code ORDER BY row_no NULLS FIRST, line_no NULLS FIRST, lvl) - 1
       AS entry_pos, kind, id, name, parent_id
FROM res WHERE kind <> 'location'
"""

HIERARCHY_ANCESTORS_SQL = _RESOURCES_CTE + """,
d AS (SELECT DISTINCT ght_code, id, parent_id FROM res WHERE parent_id IS NOT NULL),
a2 AS (SELECT DISTINCT a.ght_code, a.id, b.parent_id AS anc FROM d a JOIN d b ON a.ght_code = b.ght_code AND a.parent_id = b.id),
a3 AS (SELECT DISTINCT a.ght_code, a.id, b.parent_id AS anc FROM a2 a JOIN d b ON a.ght_code = b.ght_code AND a.anc = b.id),
u AS (SELECT ght_code, id, parent_id AS ancestor_id, 1 AS distance FROM d
      UNION ALL SELECT ght_code, id, anc, 2 FROM a2 UNION ALL SELECT ght_code, id, anc, 3 FROM a3)
SELECT ght_code, id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM u GROUP BY ALL
"""

RESOURCE_IDS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord,
                  regexp_replace(finess, '^\s+|\s+$', '', 'g') AS f FROM ght_roster)
SELECT r.row_no, x.line_no, 'bundle-ght-' || replace(ght_code, '_', '-') AS bundle_id,
       'ght-' || replace(ght_code, '_', '-') AS group_id, f || '-' || row_ord AS entity_id,
       CASE WHEN x.line_no IS NOT NULL THEN f || '-' || x.nofinesset END AS facility_id,
       CASE WHEN x.line_no IS NOT NULL THEN f || '-' || x.nofinesset || '-loc' END AS location_id
FROM r LEFT JOIN registry_facilities x ON x.nofinessej = r.finess
WHERE r.ght_code IS NOT NULL AND r.finess IS NOT NULL
"""

LEGAL_ENTITY_ORGANIZATIONS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord,
                  regexp_replace(finess, '^\s+|\s+$', '', 'g') AS f FROM ght_roster)
SELECT row_no, ght_code, f || '-' || row_ord AS id, etablissement AS name,
       '<div xmlns="http://www.w3.org/1999/xhtml">Entité Juridique - finess '
       || replace(replace(replace(finess, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</div>' AS div,
       f AS identifier_value, 'Organization/ght-' || replace(ght_code, '_', '-') AS part_of
FROM r WHERE ght_code IS NOT NULL AND finess IS NOT NULL
"""

GROUP_ORGANIZATIONS_SQL = """
WITH gs AS (SELECT ght_code, first(ght_libelle ORDER BY row_no) AS label, first(region ORDER BY row_no) AS region,
                   count(*) AS n FROM ght_roster WHERE ght_code IS NOT NULL GROUP BY ght_code)
SELECT ght_code, 'ght-' || replace(ght_code, '_', '-') AS id,
       'GHT ' || upper(substr(label, 1, 1)) || lower(substr(label, 2)) AS name,
       '<div xmlns="http://www.w3.org/1999/xhtml">'
       || replace(replace(replace('GHT ' || label || ' - Région ' || region || ' - ' || n
                                  || ' établissements juridiques', '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || '</div>' AS div,
       'ght-' || replace(ght_code, '_', '-') AS identifier_value, region AS state
FROM gs
"""

_MISSING = "('NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a', '#N/A', '<NA>')"


def _p(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_MISSING} THEN NULL ELSE {c} END"


FACILITY_ORGANIZATIONS_SQL = rf"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord,
                  regexp_replace(finess, '^\s+|\s+$', '', 'g') AS f FROM ght_roster),
p AS (SELECT r.row_no, r.row_ord, r.f, x.* EXCLUDE (commune) FROM r JOIN registry_facilities x ON x.nofinessej = r.finess
      WHERE r.ght_code IS NOT NULL AND r.finess IS NOT NULL)
SELECT row_no, line_no, f || '-' || nofinesset AS id, rs AS name, {_p('datemaj')} || 'T00:00:00Z' AS last_updated,
       nofinesset AS eg_value, dateouv AS period_start, {_p('siret')} AS siret,
       list_filter([{_p('codeape')}, {_p('categetab')}, {_p('categagretab')}, {_p('codemft')}, {_p('codesph')}],
                   lambda x: x IS NOT NULL) AS extension_codes,
       nullif(concat_ws(' ', {_p('numvoie')}, {_p('typvoie')}, {_p('compvoie')}, {_p('voie')}), '') AS address_line,
       CASE WHEN regexp_matches(ligneacheminement, '^[0-9]+\s')
            THEN regexp_extract(ligneacheminement, '^([0-9]+)\s', 1) END AS postal_code,
       CASE WHEN regexp_matches(ligneacheminement, '^[0-9]+\s')
            THEN regexp_extract(ligneacheminement, '^[0-9]+\s([^\r\n]*)', 1) END AS city,
       'Organization/' || f || '-' || row_ord AS part_of
FROM p
"""
