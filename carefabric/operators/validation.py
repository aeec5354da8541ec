"""Document validation: a verdict per XML document and pass/fail totals.

Each document is checked on its own, so the work is spread over the
documents' partitions; a document that cannot be parsed fails without
stopping the job.  The checks are the structural rules of the published
documents: well-formed XML, a ``Bundle`` root in the FHIR namespace, only
known FHIR element names, and ids made of letters, digits, '-' and '.'
(1 to 64 characters).  The parsing runs in an Arrow-batched pandas UDF,
because XML well-formedness is not expressible with column functions.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FHIR_NS = "http://hl7.org/fhir"

# Element names the published documents may use in the FHIR namespace.
KNOWN_ELEMENTS = frozenset("""
Bundle type entry resource Organization Location CodeSystem concept code display id meta lastUpdated
text status extension valueCoding system identifier use value period start coding name address line city
postalCode state partOf reference position longitude latitude managingOrganization
""".split())

ID_PATTERN = r"[A-Za-z0-9\-\.]{1,64}"


def document_is_valid(document: str | bytes | None, elements: frozenset[str] = KNOWN_ELEMENTS, id_pattern: str = ID_PATTERN) -> bool:
    """Bytes are decoded as the document itself declares, text is taken as it is; what cannot be decoded is not valid."""
    if document is None:
        return False
    try:
        root = ET.fromstring(document if isinstance(document, str) else bytes(document))
    except (ET.ParseError, LookupError, ValueError):
        return False
    prefix = "{" + FHIR_NS + "}"
    if root.tag != prefix + "Bundle":
        return False
    for el in root.iter():
        if not isinstance(el.tag, str) or not el.tag.startswith(prefix):
            continue
        local = el.tag[len(prefix):]
        if local not in elements:
            return False
        if local == "id" and not re.fullmatch(id_pattern, el.get("value") or ""):
            return False
    return True


def validate_documents(files: DataFrame, elements: frozenset[str] = KNOWN_ELEMENTS, id_pattern: str = ID_PATTERN) -> DataFrame:
    """file_id, path, valid for every document, as text or bytes; elements names those allowed, and id_pattern fits whole ids."""
    @F.pandas_udf(T.BooleanType())
    def is_valid(docs: pd.Series) -> pd.Series:
        return docs.map(lambda document: document_is_valid(document, elements, id_pattern)).astype(bool)

    return files.select("file_id", "path", is_valid(F.col("content")).alias("valid"))


def validation_summary(verdicts: DataFrame) -> DataFrame:
    """One row: total, ok, ko and the message 'Total N : OK=n / KO=n'."""
    agg = verdicts.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("valid")).alias("ok"),
                       F.count_if(~F.col("valid")).alias("ko"))
    return agg.select("total", "ok", "ko", F.format_string("Total %d : OK=%d / KO=%d", "total", "ok", "ko").alias("message"))


def read_documents(spark, folder: str, pattern: str = "*.xml") -> DataFrame:
    """Every file of a folder, read whole as bytes: (file_id, path, content)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", "content"))
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")
