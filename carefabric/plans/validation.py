"""Validation jobs over XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.operators import schema_validation
from carefabric.operators import validation as val
from carefabric.session import materialize
from carefabric.sources.tables import read_table


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail for each stored XML document."""
    return val.validate_documents(read_table(spark, folder, "xml_files"))


def validate_xml_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Total, passed and failed documents, with the summary message."""
    return val.validation_summary(val.validate_documents(read_table(spark, folder, "xml_files")))


def validate_folder(spark: SparkSession, xml_folder: str,
                    elements: frozenset[str] = val.KNOWN_ELEMENTS, id_pattern: str = val.ID_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Stored per-document verdicts, and their totals, for every ``*.xml`` file of a folder."""
    verdicts = materialize(val.validate_documents(val.read_documents(spark, xml_folder), elements, id_pattern), "verdicts")
    return verdicts, val.validation_summary(verdicts)


def validate_against_schema(spark: SparkSession, folder: str, schema: str = "bundle.xsd") -> DataFrame:
    """Whether each stored document is valid under the stored schema of this path."""
    judged = schema_validation.validate_against_schema(
        read_table(spark, folder, "schema_documents"), read_table(spark, folder, "xml_schemas"), schema)
    return judged.select("document_id", "path", "valid")


def validate_folder_against_schema(spark: SparkSession, xml_folder: str, schema_folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Stored verdicts with reasons, and their totals, for every ``*.xml`` file of a folder.

    schema names the first schema file, below the folder that also holds the files it refers to.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.xsd").option("recursiveFileLookup", "true").load(schema_folder)
    text_of = F.udf(schema_validation.decoded, "string")   # a handful of files
    # The last occurrence: storage may put its own name before the folder.
    inner = F.substring_index("path", f"/{schema_folder.rstrip('/').rpartition('/')[2]}/", -1)
    schemas = found.select(F.lit(0).alias("schema_id"), inner.alias("path"), text_of("content").alias("content"))
    judged = schema_validation.validate_against_schema(val.read_documents(spark, xml_folder), schemas, schema)
    verdicts = materialize(judged.select("file_id", "path", "valid", "reason"), "schema-verdicts")
    return verdicts, val.validation_summary(verdicts)
