"""Carrying the columns that an operator does not know, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one struct `others`, so that working columns clash with none."""
    others = [F.col(_quoted(c)) for c in docs.columns if c not in used] or [F.lit(0).alias("none")]
    return docs.select(*used, F.struct(*others).alias("others"))


def unpack(packed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of docs in their order, then the added ones, which replace others of their names."""
    others = packed.schema["others"].dataType.names
    return packed.select(*(F.col(f"others.{_quoted(c)}").alias(c) if c in others else F.col(c)
                           for c in docs.columns if c not in added), *added)
