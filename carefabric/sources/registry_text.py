"""Raw registry lines: decoding, routing by record type and field parsing.

A registry file is ISO-8859-1 text with one record per line.  Facility lines
start with ``structureet`` and carry 32 ``;``-separated fields; geolocation
lines start with ``geolocalisation`` and carry 6.  A field wrapped in ``"``
may hold ``;`` and doubled quotes inside it stand for one.  All of it is
done with native expressions (``decode``, ``from_csv``), so the parse runs in
the JVM over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefabric.functions.text import value_or_null
from carefabric.session import materialize
from carefabric.sources.tables import FACILITY_FIELDS, GEO_FIELDS

FACILITY_TAG = "structureet"
GEO_TAG = "geolocalisation"
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_QUOTED = r'"(?:[^"]|"")*"'
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def decoded_text(line: Column) -> Column:
    """Bytes as ISO-8859-1 text (every byte one character), one trailing CR removed."""
    return F.regexp_replace(F.decode(line, "ISO-8859-1"), r"\r\z", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a raw registry file, or of a folder of its parts in name order.

    Line numbers count from 0 over all parts, however the files are split for reading: every split
    numbers its own lines, and the line counts of the splits give each its offset.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    kept = materialize(raw.select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"),
                                  F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")), "registry-lines")
    splits = kept.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)   # one row per split
    offsets = splits.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return kept.join(offsets, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def record_type(text: Column) -> Column:
    return (F.when(F.startswith(text, F.lit(FACILITY_TAG)), F.lit(FACILITY_TAG))
            .when(F.startswith(text, F.lit(GEO_TAG)), F.lit(GEO_TAG)))


def field_count(text: Column) -> Column:
    """Number of ';'-separated fields, separators inside quoted fields not counted."""
    bare = F.regexp_replace(text, _QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(";"), F.lit(""))) + 1


def with_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", decoded_text(F.col("line"))).withColumn("record_type", record_type(F.col("text")))


def split_records(lines: DataFrame) -> DataFrame:
    """Lines of a known record type with their decoded text; all other lines dropped."""
    t = with_text(lines)
    return t.filter(F.col("record_type").isNotNull()).select("line_id", "delivery", "line_no", "record_type", "text")


def decimal(text: Column) -> Column:
    """A decimal number written as text; anything else (including 'NaN' or empty) is null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def csv_fields(text: Column, names: list[str]) -> Column:
    """The named text fields of a line."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_csv(text, schema.simpleString(), CSV_OPTIONS)


def parse_facilities(records: DataFrame, keep: tuple[str, ...] = ("line_id", "delivery")) -> DataFrame:
    """Facility lines into the 32 named text fields; lines with more than 32 fields dropped."""
    fac = records.filter(F.col("record_type") == FACILITY_TAG)
    fac = fac.filter(field_count(F.col("text")) <= len(FACILITY_FIELDS))
    parsed = fac.select("*", csv_fields(F.col("text"), FACILITY_FIELDS).alias("f"))
    return parsed.select(*keep, *[value_or_null(F.col("f")[n]).alias(n) for n in FACILITY_FIELDS])


def parse_geolocations(records: DataFrame, keep: tuple[str, ...] = ("line_id", "delivery")) -> DataFrame:
    """Geolocation lines into key, numeric coordinates, source and date."""
    geo = records.filter(F.col("record_type") == GEO_TAG)
    geo = geo.filter(field_count(F.col("text")) <= len(GEO_FIELDS))
    parsed = geo.select("*", csv_fields(F.col("text"), GEO_FIELDS).alias("f"))
    return parsed.select(
        *keep, value_or_null(F.col("f.nofinesset")).alias("nofinesset"),
        decimal(F.col("f.coordxet")).alias("coordxet"),
        decimal(F.col("f.coordyet")).alias("coordyet"),
        value_or_null(F.col("f.sourcecoordet")).alias("sourcecoordet"),
        value_or_null(F.col("f.datemaj")).alias("datemaj"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its record type, field count, acceptance and rejection reason.

    A line is accepted when its type is known, it has exactly 32 (facility)
    or 6 (geolocation) fields and its facility number (field 2) is present.
    Reasons are checked in that order: unknown_type, field_count, missing_key.
    """
    t = with_text(lines)
    n = field_count(F.col("text"))
    expected = F.when(F.col("record_type") == FACILITY_TAG, F.lit(len(FACILITY_FIELDS))).otherwise(F.lit(len(GEO_FIELDS)))
    key = F.from_csv(F.col("text"), "tag string, key string", CSV_OPTIONS)["key"]
    reason = (F.when(F.col("record_type").isNull(), F.lit("unknown_type"))
              .when(n != expected, F.lit("field_count"))
              .when(key.isNull() | (key == ""), F.lit("missing_key")))
    return t.withColumn("n_fields", n).withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def ingest(lines: DataFrame) -> DataFrame:
    """line_id, delivery, record_type, accepted, reason for every raw line."""
    return classify_lines(lines).select("line_id", "delivery", "record_type", "accepted", "reason")


def accepted_facilities(lines: DataFrame) -> DataFrame:
    """Accepted facility records, parsed, with their file and line number."""
    c = classify_lines(lines).filter(F.col("accepted") & (F.col("record_type") == FACILITY_TAG))
    return parse_facilities(c, keep=("line_id", "delivery", "line_no"))


def accepted_geolocations(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines).filter(F.col("accepted") & (F.col("record_type") == GEO_TAG))
    return parse_geolocations(c, keep=("line_id", "delivery", "line_no"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, reason and decoded text."""
    return (classify_lines(lines).filter(~F.col("accepted"))
            .select("line_id", "delivery", "line_no", "reason", "text"))
