"""Workbook jobs: the group roster and the activity nomenclature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.session import materialize
from carefabric.sources import workbooks as wb
from carefabric.sources.tables import NOMENCLATURE_FIELDS, ROSTER_FIELDS

NOMENCLATURE_SHEET = "NAF rév. 2"


def read_roster(spark: SparkSession, workbook_folder: str) -> DataFrame:
    """Roster workbooks of a folder: first sheet, columns named by position, global row ordinal.

    Columns beyond the eight named ones are kept, as ``col_9`` and onwards.
    """
    # Stored, so that each workbook is decoded once for its rows, their places and their width.
    cells = wb.with_global_ordinal(materialize(wb.read_cells(spark, workbook_folder), "roster-cells"))
    extra = max(0, wb.widest_row(cells) - len(ROSTER_FIELDS))
    return wb.named_columns(cells, ROSTER_FIELDS, extra)


def read_nomenclature(spark: SparkSession, workbook_folder: str) -> DataFrame:
    """The sheet 'NAF rév. 2' with exactly five columns, as strings with the row position.

    A workbook without that sheet fails the job; so does a sheet whose header
    does not have exactly five columns, or a row with more.
    """
    cells = materialize(wb.read_cells(spark, workbook_folder, NOMENCLATURE_SHEET), "nomenclature-cells")
    checked = cells.withColumn("values", F.when(
        (F.col("n_cols") == len(NOMENCLATURE_FIELDS)) & (F.size("values") <= len(NOMENCLATURE_FIELDS)), F.col("values")).otherwise(
        F.raise_error(F.lit(f"sheet {NOMENCLATURE_SHEET!r} must have {len(NOMENCLATURE_FIELDS)} columns"))))
    return wb.named_columns(wb.with_global_ordinal(checked), NOMENCLATURE_FIELDS)
