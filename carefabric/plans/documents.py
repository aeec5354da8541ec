"""Document jobs: Bundles per group, the activity CodeSystem, files and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.functions.text import group_key
from carefabric.operators import documents as doc
from carefabric.operators import resources as res
from carefabric.plans.resources import ORDER_ENTRIES_SQL, layout
from carefabric.session import materialize, scratch_folder
from carefabric.sinks.documents import write_pieces
from carefabric.sources.tables import read_table

CODE_SYSTEM_FILE = "cs_ape"


def serialised_resources(spark: SparkSession, folder: str, extension_base: str = fhir.DEFAULT_EXTENSION_BASE,
                         namespace: str | None = None, codes: DataFrame | None = None) -> DataFrame:
    """The resource table of a folder with each resource's JSON and XML text (optionally of some groups).

    Every resource kind reads the same placed entities and facilities, so the
    layout's shared parts are stored once rather than rebuilt per kind.
    """
    return serialised(layout(spark, folder, codes, store=True), extension_base, namespace)


def serialised(placed: res.Layout, extension_base: str = fhir.DEFAULT_EXTENSION_BASE, namespace: str | None = None) -> DataFrame:
    """The resource table of a layout with each resource's JSON and XML text."""
    return res.with_json(res.with_xml(res.resource_table(placed, extension_base), namespace))


def assemble_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's resource ids and kinds nested in document order."""
    return doc.assemble_bundles(res.outline(layout(spark, folder)).select("ght_code", "entry_pos", "id", "kind"))


def leaf_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Nomenclature sub-class rows as code and display."""
    return doc.leaf_codes(read_table(spark, folder, "naf_codes"))


def build_code_system(spark: SparkSession, folder: str, version: str = doc.DEFAULT_VERSION,
                      date: str = doc.DEFAULT_DATE) -> DataFrame:
    """The activity code system with its concepts in sheet order."""
    return doc.build_code_system(read_table(spark, folder, "naf_codes"), version, date)


def document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per group bundle and concepts of the code system."""
    r = res.outline(layout(spark, folder, place=False))
    bundles = r.groupBy("ght_code").agg(F.count(F.lit(1)).alias("n_items")).select(
        "ght_code", F.concat(F.lit("bundle-"), group_key("ght_code")).alias("document_id"), "n_items")
    cs = doc.leaf_codes(read_table(spark, folder, "naf_codes")).groupBy(
        F.lit(doc.CODE_SYSTEM_ID).alias("document_id")).agg(F.count(F.lit(1)).alias("n_items"))
    cs = cs.select(F.lit(None).cast("string").alias("ght_code"), "document_id", "n_items")
    return bundles.unionByName(cs)


def generate_group_bundles(spark: SparkSession, folder: str, out_dir: str | None = None,
                           extension_base: str = fhir.DEFAULT_EXTENSION_BASE, write: bool = True) -> DataFrame:
    """Every group's Bundle as JSON and XML; with ``write``, also ``{code}.json``/``{code}.xml`` files.

    The files are written from the document pieces, streamed per file on the
    executors; the returned DataFrame holds whole documents.
    """
    resources = serialised_resources(spark, folder, extension_base)
    if not write:
        return doc.bundle_documents(resources)
    # The pieces are stored once; the files and the returned documents both read them.
    pieces = materialize(doc.bundle_pieces(resources), "bundle-pieces")
    write_piece_files(pieces, out_dir or scratch_folder(spark, "bundles")).count()
    return doc.documents_from_pieces(pieces)


def write_bundle_files(resources: DataFrame, out_dir: str) -> DataFrame:
    return write_piece_files(doc.bundle_pieces(resources), out_dir)


def write_piece_files(pieces: DataFrame, out_dir: str) -> DataFrame:
    named = pieces.select(F.concat("ght_code", F.lit("."), "format").alias("file_name"), "format",
                          F.concat(F.lit("bundle-"), group_key("ght_code")).alias("document_id"), "piece", "text")
    return write_pieces(named, out_dir)


def write_code_system_files(nomenclature: DataFrame, out_dir: str, version: str = doc.DEFAULT_VERSION,
                            date: str = doc.DEFAULT_DATE, publisher: str | None = None) -> DataFrame:
    pieces = doc.code_system_pieces(nomenclature, version, date, publisher)
    named = pieces.select(F.concat(F.lit(CODE_SYSTEM_FILE + "."), "format").alias("file_name"), "format",
                          F.lit(doc.CODE_SYSTEM_ID).alias("document_id"), "piece", "text")
    return write_pieces(named, out_dir)


def single_group_bundle(spark: SparkSession, folder: str, code: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """The Bundle of one raw group code (the most frequent one by default), or of all for 'all'.

    Positions and ids are those of the full build: the code is a filter over
    the resource table, applied after ordinals are taken.  An unknown code
    gives no rows, writes nothing and is reported on standard output.
    """
    roster = read_table(spark, folder, "ght_roster")
    if code is None:
        top = (roster.filter(F.col("ght_code").isNotNull()).groupBy("ght_code").count()
               .orderBy(F.col("count").desc(), F.col("ght_code")).limit(1).collect())
        code = top[0]["ght_code"] if top else "all"
    if code == "all":
        resources = serialised_resources(spark, folder)
    else:
        if roster.filter(F.col("ght_code") == F.lit(code)).limit(1).count() == 0:
            print(f"unknown group code: {code!r}")
        wanted = spark.createDataFrame([(code,)], "ght_code string")
        resources = serialised_resources(spark, folder, codes=wanted)
    pieces = materialize(doc.bundle_pieces(resources), "bundle-pieces")
    write_piece_files(pieces, out_dir or scratch_folder(spark, "bundles")).count()
    return doc.documents_from_pieces(pieces)


def build_activity_code_system(spark: SparkSession, folder: str, version: str = doc.DEFAULT_VERSION,
                               date: str = doc.DEFAULT_DATE, publisher: str | None = "ORG",
                               out_dir: str | None = None, write: bool = True) -> DataFrame:
    """The activity CodeSystem as JSON and XML; with ``write``, also cs_ape.json and cs_ape.xml."""
    naf = read_table(spark, folder, "naf_codes")
    if write:
        write_code_system_files(naf, out_dir or scratch_folder(spark, "codesystem"), version, date, publisher).count()
    return doc.code_system_documents(naf, version, date, publisher)


def documents_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every bundle and the code system as JSON text."""
    bundles = doc.bundle_documents(serialised_resources(spark, folder)).select(
        F.col("bundle_id").alias("document_id"), "ght_code", "json")
    cs = doc.code_system_documents(read_table(spark, folder, "naf_codes")).select(
        F.lit(doc.CODE_SYSTEM_ID).alias("document_id"), F.lit(None).cast("string").alias("ght_code"), "json")
    return bundles.unionByName(cs)


def resources_to_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource as a FHIR XML element, exactly the text each Bundle embeds."""
    return serialised_resources(spark, folder).select("ght_code", "id", "xml")


def bundles_to_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Every group's XML Bundle document."""
    return doc.bundle_documents(serialised_resources(spark, folder)).select("ght_code", "xml")


def code_system_to_xml(spark: SparkSession, folder: str) -> DataFrame:
    """The activity code system as an XML document."""
    return doc.code_system_documents(read_table(spark, folder, "naf_codes")).select("xml")


def write_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every bundle and the code system as JSON and XML files; list the files written."""
    target = out_dir or scratch_folder(spark, "documents")
    bundles = write_bundle_files(serialised_resources(spark, folder), target)
    cs = write_code_system_files(read_table(spark, folder, "naf_codes"), target)
    return bundles.unionByName(cs).filter("error is null").select("file_name", "format", "document_id")


LEAF_CODES_SQL = "SELECT row_no, code, lib AS display FROM naf_codes WHERE length(code) = 6"

DOCUMENT_COUNTS_SQL = """
WITH g AS (SELECT nofinesset, count(*) AS n FROM registry_geo GROUP BY 1),
e AS (SELECT * FROM ght_roster WHERE ght_code IS NOT NULL AND finess IS NOT NULL),
p AS (SELECT e.ght_code, g.n IS NOT NULL AS has_loc
      FROM e JOIN registry_facilities x ON x.nofinessej = e.finess LEFT JOIN g ON g.nofinesset = x.nofinesset),
c AS (SELECT DISTINCT ght_code FROM ght_roster WHERE ght_code IS NOT NULL)
SELECT c.ght_code, 'bundle-ght-' || replace(c.ght_code, '_', '-') AS document_id,
       1 + (SELECT count(*) FROM e WHERE e.ght_code = c.ght_code)
         + (SELECT count(*) + count(*) FILTER (WHERE has_loc) FROM p WHERE p.ght_code = c.ght_code) AS n_items
FROM c
UNION ALL
SELECT NULL, 'APE', count(*) FROM naf_codes WHERE length(code) = 6
"""


def bundle_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, bytes and chunks of every group document, largest first."""
    return doc.bundle_size_report(doc.piece_sizes(serialised_resources(spark, folder))).orderBy(
        F.col("json_bytes").desc(), "ght_code")

ASSEMBLE_BUNDLES_SQL = "WITH e AS (" + ORDER_ENTRIES_SQL + """)
SELECT ght_code, 'bundle-ght-' || replace(ght_code, '_', '-') AS bundle_id, 'document' AS type,
       list(id ORDER BY entry_pos) AS entry_ids, list(kind ORDER BY entry_pos) AS entry_kinds
FROM e GROUP BY ght_code
"""

WRITE_DOCUMENTS_SQL = """
WITH c AS (SELECT DISTINCT ght_code FROM ght_roster
           WHERE ght_code IS NOT NULL AND NOT contains(ght_code, '/') AND NOT contains(ght_code, '\\')
             AND ght_code NOT IN ('', '.', '..'))
SELECT ght_code || '.' || fmt AS file_name, fmt AS format, 'bundle-ght-' || replace(ght_code, '_', '-') AS document_id
FROM c, (VALUES ('json'), ('xml')) f(fmt)
UNION ALL
SELECT 'cs_ape.' || fmt, fmt, 'APE' FROM (VALUES ('json'), ('xml')) f(fmt)
"""
