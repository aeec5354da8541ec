"""Short codes for vectors: each part of a vector becomes the number of an entry of the part's codebook.

The codebooks come from Lloyd's method in whole numbers, so results don't depend on how Spark deals
the rows out.  From one step to the next many entries stay where they are.  A part whose entry stayed
keeps its stored distance and is compared only with entries that moved; other parts are compared with
all entries.  Equal distances go to the entry with the lower number.

Each step is one pass over stored rows.  A task adds its rows to sums per entry, and Spark adds up
the sums of all tasks; only the codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.llm.vectors import integers, packed, unpacked, with_equal_lengths
from carefabric.session import scratch_folder

SCALE = 1024    # components count as floor(SCALE * x)

STATE = "vec_id long, label string, vector binary, codes binary, distances binary, sums array<struct<slot:int,total:long>>"


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest entry for each part; all values are whole numbers."""
    distances = (parts * parts).sum(1)[:, None] - 2 * (parts @ book.T) + (book * book).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(parts)), best]


def reassigned(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entries, given those before some entries moved and the distances to them."""
    codes, distances = codes.copy(), distances.copy()
    loose = moved[codes]
    if loose.any():
        codes[loose], distances[loose] = nearest(parts[loose], book)
    fixed, entries = np.flatnonzero(~loose), np.flatnonzero(moved)
    if len(fixed) and len(entries):
        rival, distance = nearest(parts[fixed], book[entries])
        rival = entries[rival]
        wins = (distance < distances[fixed]) | (distance == distances[fixed]) & (rival < codes[fixed])
        codes[fixed[wins]], distances[fixed[wins]] = rival[wins], distance[wins]
    return codes, distances


class Codebooks:
    """The entries of all parts, and which of them moved in the last step."""

    def __init__(self, rows: np.ndarray, parts: int) -> None:
        self.cuts = [len(rows[0]) * p // parts for p in range(parts + 1)]
        self.books = [rows[:, a:b].copy() for a, b in zip(self.cuts, self.cuts[1:])]
        self.moved = [np.ones(len(rows), dtype=bool) for _ in self.books]
        # Slots of the sums: for every entry its components, then its number of parts.
        self.firsts = np.cumsum([0, *(len(b) * (b.shape[1] + 1) for b in self.books)])

    def assign(self, vectors: np.ndarray, codes: np.ndarray | None, distances: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        new = [nearest(vectors[:, a:b], book) if codes is None else reassigned(vectors[:, a:b], book, moved, codes[:, p], distances[:, p])
               for p, (a, b, book, moved) in enumerate(zip(self.cuts, self.cuts[1:], self.books, self.moved))]
        return np.stack([c for c, _ in new], 1), np.stack([d for _, d in new], 1)

    def sums(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The totals of all slots."""
        totals = []
        for p, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            counted = np.c_[vectors[:, a:b], np.ones(len(vectors))]
            totals.append(np.stack([np.bincount(codes[:, p], column, len(book)) for column in counted.T], 1).ravel())
        return np.concatenate(totals).astype(np.int64)

    def move(self, totals: dict[int, int]) -> None:
        """Every used entry becomes the mean of its parts, rounded down."""
        flat = np.zeros(self.firsts[-1], dtype=np.int64)
        flat[list(totals)] = list(totals.values())
        for p, book in enumerate(self.books):
            sums = flat[self.firsts[p]:self.firsts[p + 1]].reshape(len(book), -1)
            means = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), book.astype(np.int64)).astype(float)
            self.moved[p] = (means != book).any(1)
            self.books[p] = means

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(str(int(x)) for book in self.books for x in book.ravel()).encode()).hexdigest()


def _step(rows: DataFrame, books: Codebooks, width: type) -> DataFrame:
    """Assign all rows; each task adds one row with its sums."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(books.firsts[-1], dtype=np.int64)
        names = ["vec_id", "label", "vector", "codes", "distances", "sums"]
        sums_type = pa.list_(pa.struct([("slot", pa.int32()), ("total", pa.int64())]))
        for batch in batches:
            if not len(batch):
                continue
            if "embedding" in batch.schema.names:
                vectors, codes, distances = integers(batch["embedding"], SCALE), None, None
            else:
                vectors = unpacked(batch["vector"], width).astype(float)
                codes, distances = unpacked(batch["codes"], np.uint8), unpacked(batch["distances"], np.int64).astype(float)
            codes, distances = books.assign(vectors, codes, distances)
            totals += books.sums(vectors, codes)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], packed(vectors.astype(width)), packed(codes.astype(np.uint8)),
                                              packed(distances.astype(np.int64)), pa.nulls(len(batch), sums_type)], names=names)
        slots = np.flatnonzero(totals)
        listed = pa.StructArray.from_arrays([pa.array(slots, pa.int32()), pa.array(totals[slots])], names=["slot", "total"])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary())]
                                         + [pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), listed)], names=names)

    return rows.mapInArrow(assign, STATE)


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = scratch_folder(spark, "vector-codes")
    rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def compress(rows: DataFrame, parts: int = 4, entries: int = 256, steps: int = 4, vector: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, codes, error) per row with a usable vector, and the codebooks.

    Components count as floor(1024 * x).  The codebook of a part starts as this part of the vectors
    with the smallest vec_id.  In every step each part goes to its nearest entry, and each entry
    to the mean of its parts, rounded down; entries without parts stay.  codes holds one byte per part,
    and error the squared distances of all parts to their entries at the end.

    Rows without vec_id or a whole finite vector are left out, and so are vectors of another length
    than that of the smallest vec_id.  label comes back as text.  Components beyond 1024 count as 1024.  Repeated rows
    count one by one.  Fewer rows than entries make smaller codebooks; an empty table has none.
    Other columns of rows don't matter.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte tells at most 256 entries apart")
    spark = rows.sparkSession
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col(vector).alias("embedding"))
    kept, length = with_equal_lengths(named, "vec_id", "embedding")
    if not length:
        return spark.createDataFrame([], "vec_id long, label string, codes binary, error long"), Codebooks(np.zeros((1, parts)), parts)
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    books = Codebooks(integers(first, SCALE), parts)
    largest = kept.agg(F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))).first()[0]
    width = np.int16 if largest * SCALE < 2 ** 15 - 1 else np.int32
    state = _stored(spark, _step(kept, books, width))
    for _ in range(steps):
        totals = state.filter("sums is not null").select(F.inline("sums")).groupBy("slot").agg(F.sum("total").alias("total")).collect()
        books.move({row["slot"]: row["total"] for row in totals})
        state = _stored(spark, _step(state.filter("sums is null").select("vec_id", "label", "vector", "codes", "distances"), books, width))

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                error = unpacked(batch["distances"], np.int64).sum(1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["codes"], pa.array(error)], names=["vec_id", "label", "codes", "error"])

    return state.filter("sums is null").select("vec_id", "label", "codes", "distances").mapInArrow(
        errors, "vec_id long, label string, codes binary, error long"), books


def reconstruct(codes: np.ndarray, books: Codebooks) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(books.books)], axis=1) / SCALE
