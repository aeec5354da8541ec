"""Validation of XML documents against any XML schema that the caller supplies.

Spark's XML parser checks every document against the schema inside the executors' JVM, so the
schema alone decides: order, number and names of elements, attributes, values and namespaces.
Only documents that fail are read a second time, to tell why.
"""

from __future__ import annotations

import posixpath
import re
import xml.etree.ElementTree as ET

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.session import scratch_folder
from carefabric.sinks.documents import open_storage

XSD = "{http://www.w3.org/2001/XMLSchema}"
_DECLARED = re.compile(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._\-]+)["']""")
_MARKS = ((b"\xef\xbb\xbf", "utf-8"), (b"\xff\xfe", "utf-16-le"), (b"\xfe\xff", "utf-16-be"))


def schema_files(schemas: DataFrame, entry: str) -> dict[str, str]:
    """The texts of a schema file and of all files that it includes or imports, by path.

    schemas holds schema_id, path and content; of equal paths the smallest schema_id counts.
    """
    found: dict[str, str] = {}
    wanted = {entry}
    while wanted:
        rows = (schemas.filter(F.col("path").isin(*wanted)).groupBy("path")
                .agg(F.min_by("content", "schema_id").alias("content")).collect())
        found |= {r["path"]: r["content"] for r in rows if r["content"] is not None}
        named = set()
        for row in rows:
            try:
                root = ET.fromstring(row["content"] or "")
            except ET.ParseError:
                continue   # the schema processor reports it
            folder = posixpath.dirname(row["path"])
            named |= {posixpath.normpath(posixpath.join(folder, child.get("schemaLocation"))) for tag in ("include", "import", "redefine")
                      for child in root.iter(XSD + tag) if child.get("schemaLocation")}
        wanted = named - found.keys() - wanted
    return found


def store_schema(spark: SparkSession, files: dict[str, str]) -> str:
    """A new shared folder with the schema files, where relative locations keep their meaning."""
    folder = scratch_folder(spark, "schema")
    storage, root = open_storage(folder)
    for path, content in files.items():
        target = posixpath.normpath(f"{root}/{path}")
        if not target.startswith(f"{root}/"):
            raise ValueError(f"schema file outside its folder: {path}")
        storage.create_dir(posixpath.dirname(target), recursive=True)
        with storage.open_output_stream(target) as stream:
            stream.write(re.sub(r"^\s*<\?xml[^>]*\?>", "", content.lstrip("﻿")).encode())
    return folder


def _checked(content, schema_path: str):
    """True where the content, as text, is valid; false for null."""
    options = {"rowValidationXSDPath": schema_path, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "rejected"}
    # The parsed values don't matter, only whether the document was rejected.
    parsed = F.from_xml(F.regexp_replace(content, "^﻿", ""), "unread string, rejected string", options)
    return content.isNotNull() & parsed.isNotNull() & parsed["rejected"].isNull()


def schema_error(spark: SparkSession, schema_path: str) -> str | None:
    """Why a schema cannot be used, or None."""
    try:
        spark.range(1, numPartitions=1).select(_checked(F.concat(F.lit("<a"), F.col("id"), F.lit("/>")), schema_path)).collect()
    except (PySparkException, Py4JJavaError) as error:
        reason = re.search(r"(SAXParseException|FileNotFoundException|FileNotFound)[^\n]*", str(error))
        if reason is None:
            raise
        return reason.group()
    return None


def decoded(content: bytes | None) -> str | None:
    """The text of an XML file, by its byte order mark or declared encoding; null if it can't be decoded."""
    if content is None:
        return None
    content = bytes(content)
    encoding = next((name for mark, name in _MARKS if content.startswith(mark)), None)
    if encoding is None:
        declared = _DECLARED.match(content)
        encoding = declared.group(1).decode() if declared else "utf-8"
    try:
        return content.decode(encoding)
    except (LookupError, ValueError):
        return None


def failure_reason(content: str | None, declared: frozenset[str]) -> str:
    """Why a rejected document fails, in short; declared holds the element names of the schema."""
    if content is None:
        return "no readable text"
    try:
        root = ET.fromstring(content.lstrip("﻿"))
    except (ET.ParseError, ValueError) as error:
        return f"not well-formed: {error}"
    unknown = next((el.tag.rpartition("}")[2] for el in root.iter() if el.tag.rpartition("}")[2] not in declared), None)
    return f"element not in the schema: {unknown}" if unknown else "order, number, attributes or values of elements break the schema"


def validate_against_schema(documents: DataFrame, schemas: DataFrame, entry: str = "bundle.xsd") -> DataFrame:
    """documents with `valid` and `reason` (null if valid) under the schema whose first file is entry.

    documents hold content, as text or bytes; schemas hold schema_id, path and content.  A document without
    content or that can't be parsed fails, and all do if the schema is missing or unusable.  A declared
    encoding counts for bytes only.
    """
    spark = documents.sparkSession
    if dict(documents.dtypes)["content"] == "binary":
        text_of = F.pandas_udf(lambda files: files.map(decoded), "string")
        documents = documents.withColumn("content", text_of("content"))
    files = schema_files(schemas, entry)
    problem = f"no schema file {entry}" if entry not in files else None
    if not problem:
        path = f"{store_schema(spark, files)}/{entry}"
        problem = schema_error(spark, path)
    if problem:
        return documents.withColumns({"valid": F.lit(False), "reason": F.lit(f"unusable schema: {problem}")})
    declared = frozenset(name for text in files.values() for name in re.findall(r"""element\b[^>]*?\bname\s*=\s*["']([^"']+)""", text))

    @F.pandas_udf("string")
    def reason(rejected: pd.Series) -> pd.Series:
        return rejected.map(lambda text: failure_reason(text, declared))

    judged = documents.withColumn("valid", _checked(F.col("content"), path))
    # An empty text stands in where the document passed, so that only rejected ones are read again.
    return judged.withColumn("reason", F.when(~F.col("valid"), reason(F.when(~F.col("valid"), F.col("content")).otherwise("<a/>"))))
