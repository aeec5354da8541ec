"""The registry's history archives: zip files with one text file per year.

Spark plans one task per file inside the archives, so years load side by side.  The source gives
raw lines; column expressions parse them.  A file that can't be read as a whole gives no lines but
a reason, and doesn't stop the others.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from carefabric.functions.text import value_or_null
from carefabric.session import materialize
from carefabric.sinks.documents import open_storage
from carefabric.sources.registry_text import csv_fields, decoded_text
from carefabric.sources.tables import HISTORY_FIELDS

LINES = pa.schema([("archive", pa.string()), ("file", pa.string()), ("line_no", pa.int64()), ("line", pa.binary()), ("reason", pa.string())])
BATCH_LINES = 10_000


@dataclass
class ArchivedFile(InputPartition):
    archive: str
    file: str | None
    reason: str | None = None

    def batch(self, first: int, lines: list[bytes], reason: str | None = None) -> pa.RecordBatch:
        n = max(len(lines), 1)
        columns = [[self.archive] * n, [self.file] * n, list(range(first, first + n)) if lines else [None], lines or [None], [reason] * n]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, LINES.types)], schema=LINES)


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[ArchivedFile]:
        storage, path = open_storage(self.path)
        infos = [storage.get_file_info(path)]
        if infos[0].type == fs.FileType.Directory:
            infos = storage.get_file_info(fs.FileSelector(path, recursive=True))
        elif infos[0].type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = []
        for archive in sorted(i.path for i in infos if i.type == fs.FileType.File and i.extension.lower() == "zip"):
            try:
                with storage.open_input_file(archive) as stream, zipfile.ZipFile(stream) as opened:
                    found += [ArchivedFile(archive, m.filename) for m in opened.infolist() if m.filename.lower().endswith(".csv")]
            except (OSError, ValueError, zipfile.BadZipFile) as error:
                found.append(ArchivedFile(archive, None, f"unreadable archive: {error}"))
        return found

    def read(self, partition: ArchivedFile) -> Iterator[pa.RecordBatch]:
        if partition.reason:
            yield partition.batch(0, [], partition.reason)
            return
        storage, _ = open_storage(self.path)
        with storage.open_input_file(partition.archive) as stream, zipfile.ZipFile(stream) as opened:
            try:
                # Damage shows at the end only, so the file is read once before any line goes out.
                with opened.open(partition.file) as file:
                    while file.read(1 << 20):
                        pass
            except (OSError, RuntimeError, NotImplementedError, EOFError, ValueError, zipfile.BadZipFile, zipfile.zlib.error) as error:
                yield partition.batch(0, [], f"unreadable file: {error}")
                return
            with opened.open(partition.file) as file:
                file.readline()   # the header
                first, lines = 1, []
                for line in file:
                    if line.strip():
                        lines.append(line.rstrip(b"\n"))
                    if len(lines) == BATCH_LINES:
                        yield partition.batch(first, lines)
                        first, lines = first + len(lines), []
                if lines:
                    yield partition.batch(first, lines)


class RegistryArchive(DataSource):
    """``spark.read.format("registry_archive").load(path)`` for a zip file or a folder of them."""

    @classmethod
    def name(cls) -> str:
        return "registry_archive"

    def schema(self) -> str:
        return "archive string, file string, line_no long, line binary, reason string"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"])


def read_registry_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records with their year and line, unreadable files with a reason) of the archives at a path or storage URL.

    The year stands in the file's name.  Lines count from 1 after the header.  Columns are named by
    position; empty text and words for missing values are null, and so is a date that is none.
    """
    spark.dataSource.register(RegistryArchive)
    raw = spark.read.format("registry_archive").load(path)
    year = F.regexp_extract("file", r"(\d{4})\D*$", 1)
    reason = F.coalesce("reason", F.when(year == "", "no year in the file's name"))
    fields = csv_fields(decoded_text(F.col("line")), HISTORY_FIELDS)
    parsed = raw.select("archive", "file", reason.alias("reason"), F.when(year != "", year).cast("long").alias("annee"), "line_no", fields.alias("f"))
    texts = [value_or_null(F.col("f")[c]).alias(c) for c in HISTORY_FIELDS[:-2]]
    dates = [F.col("f")[c].try_cast("date").alias(c) for c in HISTORY_FIELDS[-2:]]
    stored = materialize(parsed.select("archive", "file", "reason", "annee", "line_no", *texts, *dates), "registry-archive")
    return (stored.filter("reason is null").select("annee", "line_no", *HISTORY_FIELDS),
            stored.filter("reason is not null").select("archive", "file", "reason").distinct())
