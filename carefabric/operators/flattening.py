"""Published XML bundles back into rows, one parse per document in Arrow batches."""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from carefabric.functions.fhir import FHIR_NS

ENTRY = ("struct<entry_pos: bigint, resource_type: string, id: string, name: string, city: string, "
         "parent_id: string, longitude: double, latitude: double>")
_NS = f"{{{FHIR_NS}}}"


def _value(element: ET.Element, *path: str) -> str | None:
    """The value attribute at the end of a path of first children."""
    found = element.find("/".join(_NS + name for name in path[:1]))
    for name in path[1:]:
        found = found.find(_NS + name) if found is not None else None
    return found.get("value") if found is not None else None


_DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*", re.ASCII)


def _number(text: str | None) -> float | None:
    number = float(text) if _DECIMAL.fullmatch(text or "") else math.inf
    return number if math.isfinite(number) else None


def bundle_entries(content: str | None) -> tuple[str | None, list[dict]]:
    """(why the document gives no rows, its resources)."""
    try:
        root = ET.fromstring(content or "")
    except (ET.ParseError, ValueError) as error:
        return str(error), []
    if root.tag != f"{_NS}Bundle":
        return "root is not a FHIR Bundle", []
    rows = []
    for at, entry in enumerate(root.findall(f"{_NS}entry")):
        resource = next((r for holder in entry.findall(f"{_NS}resource") for r in holder), None)
        if resource is None:
            continue
        parent = _value(resource, "partOf", "reference") or _value(resource, "managingOrganization", "reference")
        rows.append({
            "entry_pos": at, "resource_type": resource.tag.rpartition("}")[2], "id": _value(resource, "id"),
            "name": _value(resource, "name"), "city": _value(resource, "address", "city"),
            "parent_id": parent.rpartition("/")[2] if parent is not None else None,
            "longitude": _number(_value(resource, "position", "longitude")),
            "latitude": _number(_value(resource, "position", "latitude"))})
    return None, rows


def parsed_bundles(files: DataFrame) -> DataFrame:
    """file_id, path, reason and entries of every document (file_id, path, content); one of the last two says it all."""
    def parse(batches):
        for batch in batches:
            found = [bundle_entries(content) for content in batch["content"]]
            yield pd.DataFrame({"file_id": batch["file_id"], "path": batch["path"],
                                "reason": pd.Series([f[0] for f in found], dtype=object), "entries": pd.Series([f[1] for f in found], dtype=object)})

    return files.select("file_id", "path", "content").mapInPandas(parse, f"file_id long, path string, reason string, entries array<{ENTRY}>")
