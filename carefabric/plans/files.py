"""From the files as published, workbooks and raw registry text, straight to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions import fhir
from carefabric.operators import documents as doc
from carefabric.operators.resources import build_layout
from carefabric.plans.documents import serialised, write_code_system_files, write_piece_files
from carefabric.plans.workbooks import read_nomenclature, read_roster
from carefabric.session import materialize
from carefabric.sources import registry_text as rt


def bundles_from_files(spark: SparkSession, roster_folder: str, registry_path: str, out_dir: str,
                       extension_base: str = fhir.DEFAULT_EXTENSION_BASE) -> DataFrame:
    """Every group's Bundle from roster workbooks and a raw registry file, also written to ``{code}.json`` and ``{code}.xml``.

    The three places are paths or storage URLs.  Positions in the files decide the order of the
    documents.  Registry records without a facility number are left out.
    """
    roster = materialize(read_roster(spark, roster_folder).withColumnRenamed("row_ord", "row_no"), "roster")
    lines = rt.with_text(rt.read_lines(spark, registry_path))
    facilities = materialize(rt.parse_facilities(lines, keep=("line_no",)).filter("nofinesset is not null"), "facilities")
    positions = materialize(rt.parse_geolocations(lines, keep=("line_no",)).filter("nofinesset is not null"), "geolocations")
    resources = serialised(build_layout(roster, facilities, positions, store=True), extension_base)
    pieces = materialize(doc.bundle_pieces(resources), "bundle-pieces")
    write_piece_files(pieces, out_dir).count()
    return doc.documents_from_pieces(pieces)


def code_system_from_workbook(spark: SparkSession, workbook_folder: str, out_dir: str, version: str = doc.DEFAULT_VERSION,
                              date: str = doc.DEFAULT_DATE, publisher: str | None = "ORG") -> DataFrame:
    """The activity CodeSystem from the nomenclature workbook, also written to cs_ape.json and cs_ape.xml.

    A workbook without the sheet, or with other than five columns, is an error before anything is written.
    """
    rows = materialize(read_nomenclature(spark, workbook_folder).withColumnRenamed("row_ord", "row_no"), "nomenclature")
    write_code_system_files(rows, out_dir, version, date, publisher).count()
    return doc.code_system_documents(rows, version, date, publisher)
