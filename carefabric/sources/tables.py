"""Explicit schemas of the staged input tables and a reader for a table folder.

Every registry field is text: keys keep their leading zeros and are never
cast.  Reading with an explicit schema avoids inference and lets the scan
prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_FIELDS = ["region", "ght_libelle", "ght_code", "finess", "categorie",
                 "etablissement", "commune", "code_postal"]

# The 32 fields of a facility record of the registry, in source order.
FACILITY_FIELDS = [
    "structureet", "nofinesset", "nofinessej", "rs", "rslongue", "complrs", "compldistrib",
    "numvoie", "typvoie", "voie", "compvoie", "lieuditbp", "commune", "departement",
    "libdepartement", "ligneacheminement", "telephone", "telecopie", "categetab",
    "libcategetab", "categagretab", "libcategagretab", "siret", "codeape", "codemft",
    "libmft", "codesph", "libsph", "dateouv", "dateautor", "datemaj", "numuai",
]

# The 6 fields of a geolocation record, in source order.
GEO_FIELDS = ["geolocalisation", "nofinesset", "coordxet", "coordyet", "sourcecoordet", "datemaj"]

# The 9 fields of a record of the registry's history; the last two are dates.
HISTORY_FIELDS = ["nofinesset", "nofinessej", "rs", "numvoie", "typvoie", "voie", "ligneacheminement", "date_debut", "date_fin"]

NOMENCLATURE_FIELDS = ["ligne", "code", "lib", "lib65", "lib40"]


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "ght_roster": T.StructType([T.StructField("row_no", T.LongType()), *_strings(ROSTER_FIELDS)]),
    "registry_facilities": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("snapshot", T.StringType()),
        *_strings(FACILITY_FIELDS)]),
    "registry_geo": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("snapshot", T.StringType()),
        T.StructField("geolocalisation", T.StringType()), T.StructField("nofinesset", T.StringType()),
        T.StructField("coordxet", T.DoubleType()), T.StructField("coordyet", T.DoubleType()),
        T.StructField("sourcecoordet", T.StringType()), T.StructField("datemaj", T.StringType())]),
    "registry_lines": T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("delivery", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("line", T.BinaryType()),
        T.StructField("received_at", T.TimestampType())]),
    "naf_codes": T.StructType([T.StructField("row_no", T.LongType()), *_strings(NOMENCLATURE_FIELDS)]),
    "catalog_responses": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("dataset_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType())]),
    "file_inventory": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("dir", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType())]),
    "bundle_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
        T.StructField("code", T.StringType()), T.StructField("requested_by", T.StringType())]),
    "xml_files": T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType())]),
    "xml_schemas": T.StructType([
        T.StructField("schema_id", T.LongType()), T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType())]),
    "schema_documents": T.StructType([
        T.StructField("document_id", T.LongType()), T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType())]),
    "registry_history": T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("annee", T.LongType()), *_strings(HISTORY_FIELDS[:-2]),
        *[T.StructField(n, T.DateType()) for n in HISTORY_FIELDS[-2:]]]),
    "urban_geo": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("nofinesset", T.StringType()),
        T.StructField("coordxet", T.DoubleType()), T.StructField("coordyet", T.DoubleType()),
        T.StructField("sourcecoordet", T.StringType())]),
    "facility_searches": T.StructType([T.StructField("search_id", T.LongType()), T.StructField("words", T.StringType())]),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staged table ``{folder}/{name}.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
