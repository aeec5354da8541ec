"""Operators over the group roster: one row per (group, legal entity).

The roster's sheet order is data: a legal entity's id carries its 0-based
position in the whole roster, and the first row of a group gives its label
and region.  Positions are taken before any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefabric.functions.text import capitalise_first, strip_ws
from carefabric.operators.ordering import with_ordinal
from carefabric.sources.tables import ROSTER_FIELDS


def with_row_ordinal(roster: DataFrame) -> DataFrame:
    """Add ``row_ord``: number of roster rows with a smaller ``row_no``."""
    return with_ordinal(roster, "row_no", "row_ord")


def coded_rows(roster_ord: DataFrame) -> DataFrame:
    return roster_ord.filter(F.col("ght_code").isNotNull())


def entity_rows(roster_ord: DataFrame) -> DataFrame:
    """Rows that become legal-entity resources: a group code and a registry number."""
    return roster_ord.filter(F.col("ght_code").isNotNull() & F.col("finess").isNotNull())


def group_codes(roster_ord: DataFrame) -> DataFrame:
    """Distinct codes in order of first appearance."""
    firsts = (coded_rows(roster_ord).groupBy("ght_code")
              .agg(F.min("row_ord").alias("first_row_ord")))
    return with_ordinal(firsts, "first_row_ord", "code_ord").select(
        "ght_code", "first_row_ord", "code_ord")


def select_groups(roster_ord: DataFrame, code: str) -> DataFrame:
    """Rows of one raw code (exact match), or of every coded group for 'all'."""
    if code == "all":
        return coded_rows(roster_ord)
    return roster_ord.filter(F.col("ght_code") == F.lit(code))


def known_codes(roster: DataFrame) -> DataFrame:
    return roster.select("ght_code").where(F.col("ght_code").isNotNull()).distinct()


def unknown_groups(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Requests whose code is neither 'all' nor any roster code (exact comparison)."""
    asked = requests.filter(F.col("code").isNotNull() & (F.col("code") != "all"))
    return asked.join(known_codes(roster), asked["code"] == F.col("ght_code"), "left_anti")


def group_summary(roster: DataFrame) -> DataFrame:
    """Label and region of each group's first row, and the group's row count."""
    return (roster.filter(F.col("ght_code").isNotNull()).groupBy("ght_code").agg(
        F.min_by(F.struct("ght_libelle", "region"), "row_no").alias("first"),
        F.count(F.lit(1)).alias("n_rows"))
        .select("ght_code", "first.ght_libelle", "first.region", "n_rows"))


def group_display_name(label) -> F.Column:
    """'GHT ' + label with only its first character upper-cased."""
    return F.concat(F.lit("GHT "), capitalise_first(label))


def group_names(roster: DataFrame) -> DataFrame:
    pairs = (roster.filter(F.col("ght_code").isNotNull() & F.col("ght_libelle").isNotNull())
             .select("ght_code", "ght_libelle").distinct())
    return pairs.withColumn("name", group_display_name(F.col("ght_libelle")))


def list_groups(roster_ord: DataFrame) -> DataFrame:
    """Formatted 'code : label' lines, first occurrence kept, in roster order.

    The code is right-aligned in 8 characters and never truncated; '_' becomes
    '-' in the printed line only, after deduplication.
    """
    rows = roster_ord.filter(F.col("ght_code").isNotNull() & F.col("ght_libelle").isNotNull())
    raw = rows.select("row_ord", "ght_code",
                      F.format_string("%8s : %s", "ght_code", "ght_libelle").alias("raw_line"))
    firsts = raw.groupBy("raw_line").agg(F.min_by("ght_code", "row_ord").alias("ght_code"),
                                         F.min("row_ord").alias("first_ord"))
    return (with_ordinal(firsts, "first_ord", "line_ord")
            .select("line_ord", "ght_code", F.translate("raw_line", "_", "-").alias("line")))


def group_label_conflicts(roster: DataFrame) -> DataFrame:
    labels = (roster.filter(F.col("ght_code").isNotNull() & F.col("ght_libelle").isNotNull())
              .select("ght_code", "ght_libelle").distinct())
    return (labels.groupBy("ght_code")
            .agg(F.count(F.lit(1)).alias("n_labels"), F.sort_array(F.collect_list("ght_libelle")).alias("labels"))
            .filter(F.col("n_labels") >= 2))


def roster_key_anomalies(roster: DataFrame) -> DataFrame:
    """One row per (row, anomaly) among keys that would lose or mislink resources."""
    stripped = strip_ws("finess")
    checks = [
        ("missing_code", F.col("ght_code").isNull()),
        ("underscore_code", F.contains(F.col("ght_code"), F.lit("_"))),
        ("missing_finess", F.col("finess").isNull()),
        ("padded_finess", F.col("finess") != stripped),
        ("bad_finess_length", F.length(stripped) != 9),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (roster.select("row_no", F.explode(F.array_compact(flags)).alias("anomaly")))


def duplicate_roster_rows(roster: DataFrame) -> DataFrame:
    """Sets of rows equal in all eight fields (null equal to null)."""
    return (roster.groupBy(*ROSTER_FIELDS)
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2).select("first_row_no", "n_copies"))
