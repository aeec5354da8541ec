"""Text rules shared by the registry and the roster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the registry tools read as a missing value, besides the empty string.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "nan", "NaN", "None", "n/a", "#N/A", "<NA>"]

# Unicode white space, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when a value is non-null, non-empty and not a missing-value token."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit("")) & ~c.isin(*MISSING_TOKENS)


def value_or_null(c: Column | str) -> Column:
    """The value when present, else null."""
    c = col_(c)
    return F.when(present(c), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def group_key(code: Column | str) -> Column:
    """Group resource id: 'ght-' + code with every '_' replaced by '-'."""
    return F.concat(F.lit("ght-"), F.translate(col_(code), "_", "-"))


def capitalise_first(c: Column | str) -> Column:
    """First character upper-cased, all others lower-cased (not title case)."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def xml_escape_text(c: Column | str) -> Column:
    """Escape '&', '<' and '>' exactly once for XML character data.

    Characters that XML 1.0 forbids become the replacement character.
    """
    c = F.regexp_replace(col_(c), r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "\uFFFD")
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def xml_escape_attr(c: Column | str) -> Column:
    """Escape a value for a double-quoted XML attribute; line breaks and tabs survive parsing."""
    c = F.replace(xml_escape_text(c), F.lit('"'), F.lit("&quot;"))
    for sign, reference in (("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")):
        c = F.replace(c, F.lit(sign), F.lit(reference))
    return c


def file_time(name: Column | str) -> Column:
    """Timestamp (no time zone) from the 'YYYYMMDD-HHMM' before '.csv' in a registry file name."""
    stamp = F.regexp_extract(col_(name), r"(\d{8}-\d{4})\.csv$", 1)
    return F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMdd-HHmm")).cast("timestamp_ntz")


def fingerprint(fields: list[str]) -> Column:
    """SHA-256 of the fields' values; equal exactly when every field is equal (null equal to null)."""
    return F.sha2(F.to_json(F.struct(*[F.struct(F.col(c).alias("v")).alias(c) for c in fields])), 256)
