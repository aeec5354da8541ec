"""XML text builders as column expressions.

Each builder returns '' when its content is absent, so optional elements
disappear by concatenation.  Values go into ``value`` attributes, escaped;
the XHTML narrative is embedded as markup.  A builder names its content once:
elements nest, and each mention would be computed again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carefabric.functions.text import xml_escape_attr


def value_element(name: str, c: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f'<{name} value="'), xml_escape_attr(c), F.lit('"/>')), F.lit(""))


def wrap(name: str, inner: Column) -> Column:
    """An element around others; none without content."""
    head, end = f"<{name}>", f"</{name}>"
    return F.coalesce(F.replace(F.concat(F.lit(head), inner, F.lit(end)), F.lit(head + end), F.lit("")), F.lit(""))


def plain_decimal(x: Column) -> Column:
    """A double as a plain decimal string (never exponent notation)."""
    written = x.cast("string")
    digits = F.regexp_replace(F.regexp_replace(written, "E.*$", ""), "[-.]", "")
    exponent = F.regexp_extract(written, r"E(-?[0-9]+)$", 1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), "0")
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    unsigned = F.when(exponent.isNull(), F.ltrim(written, F.lit("-"))).when(exponent >= 0, large).otherwise(small)
    s = F.concat(F.when(written.startswith("-"), "-").otherwise(""), unsigned)
    s = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), s)


def number_element(name: str, x: Column) -> Column:
    return value_element(name, plain_decimal(x))
