"""Joins between the roster and the registry, and registry quality reports.

Legal-entity numbers are matched as raw text: no trimming, case-sensitive,
leading zeros kept.  A padded roster number therefore finds no facility,
exactly as the bundles show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carefabric.functions.geo import is_lambert93, to_position
from carefabric.functions.text import fingerprint, present, value_or_null
from carefabric.operators.roster import entity_rows
from carefabric.sources.tables import FACILITY_FIELDS


def first_geolocations(geo: DataFrame) -> DataFrame:
    """Per facility number: its first geolocation record by line and the number of records.

    An aggregate, not a window, so a facility with many records is combined
    map-side instead of being gathered in one task.
    """
    return (geo.groupBy("nofinesset").agg(
        F.min_by(F.struct(F.col("line_no").alias("geo_line_no"), "coordxet", "coordyet", "sourcecoordet"),
                 "line_no").alias("g"),
        F.count(F.lit(1)).alias("geo_matches"))
        .select("nofinesset", "g.geo_line_no", "g.coordxet", "g.coordyet", "g.sourcecoordet", "geo_matches"))


def join_facilities(roster_ord: DataFrame, facilities: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairs of a coded roster entity and each registry facility of that raw number."""
    ent = entity_rows(roster_ord)
    fac = facilities.select("line_no", "nofinessej", *(columns or ["nofinesset"]))
    return ent.join(fac, ent["finess"] == fac["nofinessej"], "inner")


def join_geolocations(pairs: DataFrame, geo: DataFrame) -> DataFrame:
    """Attach each pair's first geolocation record and the number of records found."""
    first = first_geolocations(geo)
    out = pairs.join(first, "nofinesset", "left")
    return out.withColumn("geo_matches", F.coalesce(F.col("geo_matches"), F.lit(0)))


def reproject_coordinates(geo: DataFrame) -> DataFrame:
    lon, lat, rep = to_position(F.col("coordxet"), F.col("coordyet"), F.col("sourcecoordet"))
    return geo.select("line_no", "nofinesset", lon.alias("longitude"), lat.alias("latitude"),
                      rep.alias("reprojected"))


def location_problem(geo_matches, source, x, y):
    """Why a facility gets no usable position, or null when it gets one."""
    return (F.when(geo_matches == 0, F.lit("no_geolocation"))
            .when(source.isNull(), F.lit("missing_source"))
            .when(x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y), F.lit("missing_coordinates")))


# ---------------------------------------------------------------- quality reports

def registry_field_profile(facilities: DataFrame) -> DataFrame:
    """Missing values and distinct present values of each of the 32 fields.

    Distinct counts come from a (field, value) shuffle that is pre-aggregated
    map-side, so a field with one dominant value does not load one task.
    """
    stacked = facilities.select(F.explode(F.array(*[
        F.struct(F.lit(pos).alias("field_pos"), F.when(present(name), F.col(name)).alias("value"))
        for pos, name in enumerate(FACILITY_FIELDS, start=1)])).alias("f")).select("f.*")
    per_value = stacked.groupBy("field_pos", "value").agg(F.count(F.lit(1)).alias("n"))
    names = F.element_at(F.array(*[F.lit(n) for n in FACILITY_FIELDS]), F.col("field_pos"))
    return (per_value.groupBy("field_pos").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"))
        .select(names.alias("field"), F.col("field_pos").cast("int"), "n_rows", "n_missing", "n_distinct"))


def department_coverage(roster: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per department, the stock's facility numbers and the share that lands in a group bundle.

    A facility's department and its label come from its last stock line (on
    equal line numbers, the larger values).  A facility is in a bundle when
    any of its lines names the legal entity of a coded roster row.  Roster
    numbers are made distinct before the semi-join, so an entity repeated on
    many roster rows does not multiply facility lines.
    """
    dept, label = value_or_null("departement"), value_or_null("libdepartement")
    last = (facilities.filter(F.col("nofinesset").isNotNull()).groupBy("nofinesset")
            .agg(F.max_by(F.struct(dept.alias("d"), label.alias("l")),
                          F.struct("line_no", F.coalesce(dept, F.lit("")), F.coalesce(label, F.lit("")))).alias("v")))
    entities = entity_rows(roster).select(F.col("finess").alias("nofinessej")).distinct()
    covered = (facilities.join(entities, "nofinessej", "left_semi").select("nofinesset").distinct()
               .withColumn("in_bundle", F.lit(True)))
    per_dept = (last.join(covered, "nofinesset", "left")
                .groupBy(F.col("v.d").alias("departement"))
                .agg(F.min("v.l").alias("libdepartement"), F.count(F.lit(1)).alias("n_facilities"),
                     F.count("in_bundle").alias("n_in_bundles")))
    return per_dept.withColumn("share", F.col("n_in_bundles") / F.col("n_facilities"))


def duplicate_facility_records(facilities: DataFrame) -> DataFrame:
    """Facility numbers on several lines; identical when all 32 fields agree."""
    prints = facilities.select("nofinesset", "line_no", fingerprint(FACILITY_FIELDS).alias("fp"))
    return (prints.groupBy("nofinesset").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"),
        (F.min("fp") == F.max("fp")).alias("identical"))
        .filter(F.col("n_lines") >= 2))


def duplicate_geolocations(geo: DataFrame) -> DataFrame:
    point = F.when(F.col("coordxet").isNotNull() & F.col("coordyet").isNotNull()
                   & ~F.isnan("coordxet") & ~F.isnan("coordyet"),
                   F.struct("coordxet", "coordyet"))
    return (geo.groupBy("nofinesset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(point).alias("n_points"),
        F.min("line_no").alias("kept_line_no"))
        .filter(F.col("n_rows") >= 2))


def unmatched_geolocations(geo: DataFrame, facilities: DataFrame) -> DataFrame:
    known = facilities.select("nofinesset").distinct()
    return geo.join(known, "nofinesset", "left_anti").select("line_no", "nofinesset")


def non_lambert_points(geo: DataFrame) -> DataFrame:
    src = F.col("sourcecoordet")
    kept = geo.filter(src.isNull() | ~is_lambert93(src))
    return (kept.groupBy(F.substring_index(src, ",", -1).alias("projection"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def top_legal_entities(facilities: DataFrame, roster: DataFrame, k: int = 20) -> DataFrame:
    """The k legal entities with most facility records (a top-k report)."""
    counts = facilities.groupBy("nofinessej").agg(F.count(F.lit(1)).alias("n_facilities"))
    top = counts.orderBy(F.col("n_facilities").desc(), F.col("nofinessej").asc()).limit(k)
    listed = roster.select(F.col("finess").alias("nofinessej")).where(F.col("finess").isNotNull()).distinct()
    flagged = top.join(listed.withColumn("in_roster", F.lit(True)), "nofinessej", "left")
    w = Window.orderBy(F.col("n_facilities").desc(), F.col("nofinessej").asc())
    return flagged.select(F.row_number().over(w).cast("int").alias("rank"), "nofinessej", "n_facilities",
                          F.coalesce("in_roster", F.lit(False)).alias("in_roster"))


def orphan_roster_entities(roster: DataFrame, facilities: DataFrame) -> DataFrame:
    ent = roster.filter(F.col("ght_code").isNotNull() & F.col("finess").isNotNull())
    held = facilities.select(F.col("nofinessej")).distinct()
    return (ent.join(held, ent["finess"] == held["nofinessej"], "left_anti")
            .select("row_no", "ght_code", "finess"))
