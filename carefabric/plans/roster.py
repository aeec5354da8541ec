"""Roster jobs: ordinals, group codes, selection, listing and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.operators import registry as reg
from carefabric.operators import roster as ros
from carefabric.sources.tables import read_table


def _roster(spark, folder):
    return read_table(spark, folder, "ght_roster")


def with_row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row's dense 0-based position in the whole roster."""
    return ros.with_row_ordinal(_roster(spark, folder)).select("row_no", "row_ord")


def group_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct group codes in order of first appearance."""
    return ros.group_codes(ros.with_row_ordinal(_roster(spark, folder)))


def select_groups(spark: SparkSession, folder: str, code: str = "all") -> DataFrame:
    """Roster rows of one raw group code, or of every coded group for 'all'."""
    ro = ros.with_row_ordinal(_roster(spark, folder))
    return ros.select_groups(ro, code).select("row_no", "row_ord", "ght_code", "finess")


def unknown_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle requests whose code names no roster group."""
    return ros.unknown_groups(read_table(spark, folder, "bundle_requests"),
                              _roster(spark, folder)).select("request_id", "code")


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Label and region of each group's first row and its row count."""
    return ros.group_summary(_roster(spark, folder))


def group_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display name 'GHT Label' of every (code, label) pair."""
    return ros.group_names(_roster(spark, folder))


def list_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted 'code : label' lines, first occurrence kept, in roster order."""
    return ros.list_groups(ros.with_row_ordinal(_roster(spark, folder)))


def print_group_list(spark: SparkSession, folder: str) -> None:
    """Print the listing in order, streaming rows rather than collecting them."""
    for row in list_groups(spark, folder).orderBy("line_ord").toLocalIterator():
        print(row["line"])


def group_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Group codes carrying more than one label."""
    return ros.group_label_conflicts(_roster(spark, folder))


def roster_key_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose keys would lose or mislink resources."""
    return ros.roster_key_anomalies(_roster(spark, folder))


def duplicate_roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of roster rows equal in all eight fields."""
    return ros.duplicate_roster_rows(_roster(spark, folder))


def orphan_roster_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Roster legal entities without any facility in the registry stock."""
    return reg.orphan_roster_entities(_roster(spark, folder), read_table(spark, folder, "registry_facilities"))


GROUP_CODES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster),
f AS (SELECT ght_code, min(row_ord) AS first_row_ord FROM r WHERE ght_code IS NOT NULL GROUP BY ght_code)
SELECT ght_code, first_row_ord, row_number() OVER (ORDER BY first_row_ord) - 1 AS code_ord FROM f
"""

WITH_ROW_ORDINAL_SQL = "SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster"

SELECT_ALL_GROUPS_SQL = """
SELECT row_no, row_ord, ght_code, finess FROM
  (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster) WHERE ght_code IS NOT NULL
"""

UNKNOWN_GROUPS_SQL = """
SELECT request_id, code FROM bundle_requests q
WHERE code IS NOT NULL AND code <> 'all'
  AND NOT EXISTS (SELECT 1 FROM ght_roster r WHERE r.ght_code = q.code)
"""

GROUP_SUMMARY_SQL = """
SELECT ght_code, first(ght_libelle ORDER BY row_no) AS ght_libelle, first(region ORDER BY row_no) AS region,
       count(*) AS n_rows
FROM ght_roster WHERE ght_code IS NOT NULL GROUP BY ght_code
"""

GROUP_LABEL_CONFLICTS_SQL = """
SELECT ght_code, count(*) AS n_labels, list_sort(list(ght_libelle)) AS labels FROM
  (SELECT DISTINCT ght_code, ght_libelle FROM ght_roster WHERE ght_code IS NOT NULL AND ght_libelle IS NOT NULL)
GROUP BY ght_code HAVING count(*) >= 2
"""

DUPLICATE_ROSTER_ROWS_SQL = """
SELECT min(row_no) AS first_row_no, count(*) AS n_copies FROM ght_roster
GROUP BY region, ght_libelle, ght_code, finess, categorie, etablissement, commune, code_postal
HAVING count(*) >= 2
"""

ORPHAN_ROSTER_ENTITIES_SQL = """
SELECT row_no, ght_code, finess FROM ght_roster r
WHERE ght_code IS NOT NULL AND finess IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registry_facilities f WHERE f.nofinessej = r.finess)
"""

LIST_GROUPS_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_ord FROM ght_roster
           WHERE ght_code IS NOT NULL AND ght_libelle IS NOT NULL),
l AS (SELECT row_ord, ght_code, lpad(ght_code, CAST(greatest(8, length(ght_code)) AS INTEGER), ' ') || ' : ' || ght_libelle AS raw_line
      FROM r),
k AS (SELECT raw_line, min(row_ord) AS first_ord, first(ght_code ORDER BY row_ord) AS ght_code FROM l GROUP BY raw_line)
SELECT row_number() OVER (ORDER BY first_ord) - 1 AS line_ord, ght_code, replace(raw_line, '_', '-') AS line FROM k
"""

GROUP_NAMES_SQL = """
SELECT DISTINCT ght_code, ght_libelle,
       'GHT ' || upper(substr(ght_libelle, 1, 1)) || lower(substr(ght_libelle, 2)) AS name
FROM ght_roster WHERE ght_code IS NOT NULL AND ght_libelle IS NOT NULL
"""

ROSTER_KEY_ANOMALIES_SQL = r"""
WITH r AS (SELECT row_no, ght_code, finess, regexp_replace(finess, '^\s+|\s+$', '', 'g') AS f FROM ght_roster)
SELECT row_no, 'missing_code' AS anomaly FROM r WHERE ght_code IS NULL
UNION ALL SELECT row_no, 'underscore_code' FROM r WHERE contains(ght_code, '_')
UNION ALL SELECT row_no, 'missing_finess' FROM r WHERE finess IS NULL
UNION ALL SELECT row_no, 'padded_finess' FROM r WHERE finess <> f
UNION ALL SELECT row_no, 'bad_finess_length' FROM r WHERE length(f) <> 9
"""
