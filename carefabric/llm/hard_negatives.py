"""Hard negatives: for an anchor and a similar row of its label, the most similar rows of other labels.

The rows stand in an inverted multi-index.  A codebook for each half of the vectors, fitted on a
bounded sample, gives every row two codes, and rows with the same two codes form a cell.  For an
anchor, a half-score plus the radius of a code bounds what any row with this code can add to the
inner product.  A heap over the two sorted lists of bounds visits the cells from the highest sum
down, and the search ends when no cell left can change the result.  The result is exact.

Spark deals the cells out in blocks of bounded size, large cells to several blocks, and each task
searches one block for a block of anchors.  Only the best rows of each block are shuffled on.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefabric.llm.vectors import integers, packed, unpacked, with_equal_lengths
from carefabric.session import materialize

SCALE = 256                 # components are compared as floor(SCALE * x)
SAMPLE_ROWS = 1 << 14       # the codebooks are fitted on so many rows at most
BLOCK_ROWS = 1 << 16        # rows of a block
LEAST_BLOCK_ROWS = 1 << 13  # smaller blocks cost more than they gain
ANCHOR_ROWS = 1 << 16       # anchors that one task searches for
FIRST_LOOK = 1 << 10        # rows scored before the first test whether the search may end

FOUND = "anchor_id long, anchor_key long, wish int, vec_id long, score long"


def fit_codebook(sample: np.ndarray, entries: int, steps: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows of the sample."""
    book = sample[np.linspace(0, len(sample) - 1, min(entries, len(sample))).astype(int)].copy()
    for _ in range(steps):
        nearest = nearest_entries(sample, book)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, sample)
        book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return book


def nearest_entries(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book * book).sum(1) - 2 * vectors @ book.T).argmin(1)


def cells_from_the_top(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs of two descending lists, by descending sum."""
    heap = [(-(first[0] + second[0]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))


class Block:
    """The cells of one block of rows, ready for searches."""

    def __init__(self, rows: pa.Table, books: tuple[np.ndarray, np.ndarray]) -> None:
        codes = rows["cell"].to_numpy()
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        vectors = unpacked(rows["vector"], np.int32)[order]
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.half = vectors.shape[1] // 2
        longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max())
        self.exact_below = 2.0 ** 24 / max(longest, 1.0)   # of an anchor's length, for 32-bit sums
        self.vectors = vectors.astype(np.float64)
        self.narrow = vectors.astype(np.float32)
        bounds = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1], True])
        per_half = [np.unique(part, return_inverse=True) for part in np.divmod(codes[bounds[:-1]], len(books[1]))]
        self.cells = {pair: span for pair, span in zip(zip(*(p[1].tolist() for p in per_half)), zip(bounds[:-1].tolist(), bounds[1:].tolist()))}
        self.entries, self.radii = [], []
        for book, (used, _), codes_of, part in zip(books, per_half, np.divmod(codes, len(books[1])),
                                                   (self.vectors[:, :self.half], self.vectors[:, self.half:])):
            distance = np.sqrt(((part - book[codes_of]) ** 2).sum(1))
            radius = np.zeros(len(book))
            np.maximum.at(radius, codes_of, distance)
            self.entries.append(book[used])
            self.radii.append(radius[used])

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """The most that rows with each used code can add to the score of each anchor, for both halves."""
        halves = anchors[:, :self.half], anchors[:, self.half:]
        return [half @ entries.T + np.sqrt((half * half).sum(1))[:, None] * radii
                for half, entries, radii in zip(halves, self.entries, self.radii)]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, bounds: list[np.ndarray], windows: list[tuple[float, float]],
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the first `count` allowed rows with a score in each window, equal scores by id."""
        vectors = self.narrow if np.sqrt(anchor @ anchor) < self.exact_below else self.vectors
        anchor = anchor.astype(vectors.dtype)
        orders = [np.argsort(-b, kind="stable") for b in bounds]
        sequences = [b[o].tolist() for b, o in zip(bounds, orders)]
        first, second = (o.tolist() for o in orders)
        scores = np.full(len(self.ids), -np.inf, dtype=vectors.dtype)
        lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
        seen, look, found = 0, FIRST_LOOK, None
        for bound, i, j in cells_from_the_top(*sequences):
            reach = math.floor(bound + 1e-6 * abs(bound) + 1e-6)   # no row of this cell or a later one scores higher
            if reach < lowest:
                break
            if seen >= look:
                found = self._in_windows(scores, allowed, lowest, highest, windows, count)
                if all(reach < low or len(ids) == count and own[-1] > reach for (ids, own), (low, _) in zip(found, windows)):
                    return found
                look = 4 * seen
            span = self.cells.get((first[i], second[j]))
            if span:
                np.dot(vectors[span[0]:span[1]], anchor, out=scores[span[0]:span[1]])
                seen += span[1] - span[0]
        return self._in_windows(scores, allowed, lowest, highest, windows, count)

    def _in_windows(self, scores, allowed, lowest, highest, windows, count):
        near = np.flatnonzero(allowed & (scores >= lowest) & (scores <= highest) & (scores > -np.inf))
        near = near[np.lexsort((self.ids[near], -scores[near]))]
        ids, own = self.ids[near], scores[near]
        result = []
        for low, high in windows:
            start = np.searchsorted(-own, -high, "left")
            stop = min(start + count, np.searchsorted(-own, -low, "right"))
            result.append((ids[start:stop], own[start:stop]))
        return result


def _search(index: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], blocks: int, anchor_blocks: int,
            same_label: bool, count: int) -> DataFrame:
    """The first `count` rows for every wish of every anchor; a wish is a lowest and a highest score."""
    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], [], [], []]
        if len(rows) and len(wanted):
            block = Block(rows, books)
            vectors = unpacked(wanted["vector"], np.int32).astype(np.float64)
            bounds = block.half_bounds(vectors)
            for n, (anchor_id, key, label, wishes) in enumerate(zip(*(wanted[c].to_pylist() for c in ("vec_id", "anchor_key", "label", "wishes")))):
                allowed = (block.labels == label) & (block.ids != anchor_id) if same_label else block.labels != label
                windows = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in wishes]
                for wish, (ids, scores) in enumerate(block.best(vectors[n], allowed, [b[n] for b in bounds], windows, count)):
                    for column, values in zip(columns, ([anchor_id] * len(ids), [key] * len(ids), [wish] * len(ids), ids.tolist(), scores.astype(np.int64).tolist())):
                        column.extend(values)
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "anchor_key", "wish", "vec_id", "score"])

    # A block of anchors meets every block of rows; rows are repeated only beyond ANCHOR_ROWS anchors.
    left = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    right = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "anchor_key", "wish").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest_percent: int = 50,
         highest_percent: int = 95, vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among rows.

    rows hold vec_id (an integer), label and a vector.  A score is the inner product of two vectors whose
    components are floor(256 * x); equal scores are ordered by vec_id.  The positives of an anchor are
    the first other rows of its label.  The negatives of a positive are the first rows of other labels
    that score between the two percentages of the positive's score.

    Rows without vec_id, label or a whole finite vector take no part, nor do vectors of another length
    than that of the smallest vec_id.  Components beyond 4096 count as 4096.  Equal anchors count once,
    other repeated rows one by one.  Other columns of rows don't matter.  An empty table has no negatives.
    """
    spark = rows.sparkSession
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label_value"),
                        F.col(vector).alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    kept, length = with_equal_lengths(named.filter(F.col("label_value").isNotNull()), "vec_id", "embedding")
    # Labels of any type are compared by a hash.
    kept = kept.select("vec_id", F.xxhash64(F.col("label_value").cast("string")).alias("label"), "embedding", "is_anchor")
    size = kept.count() if length else 0
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return spark.createDataFrame([], result)
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    sampled, half = integers(sample, SCALE), length // 2
    entries = int(min(128, max(4, 2 ** round(math.log2(size) / 4))))
    books = fit_codebook(sampled[:, :half], entries), fit_codebook(sampled[:, half:], entries)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = integers(batch["embedding"], SCALE)
                cells = nearest_entries(vectors[:, :half], books[0]) * len(books[1]) + nearest_entries(vectors[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["is_anchor"], pa.array(cells, pa.int32()),
                                                  packed(vectors.astype(np.int32))], names=["vec_id", "label", "is_anchor", "cell", "vector"])

    placed = materialize(kept.mapInArrow(place, "vec_id long, label long, is_anchor boolean, cell int, vector binary"), "negatives-cells")
    # At most 128 * 128 cells, whatever the number of rows.
    block_rows = min(BLOCK_ROWS, max(LEAST_BLOCK_ROWS, math.ceil(size / (2 * spark.sparkContext.defaultParallelism))))
    homes, rows_before = [], 0
    anchor_count = 0
    for cell in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).orderBy("cell").collect():
        first, last = rows_before // block_rows, (rows_before + cell["rows"] - 1) // block_rows
        homes.append((cell["cell"], first, last - first + 1 if cell["rows"] > block_rows else 1))
        rows_before += cell["rows"]
        anchor_count += cell["anchors"]
    if not anchor_count:
        return spark.createDataFrame([], result)
    blocks = max(first + n for _, first, n in homes)
    home = F.broadcast(spark.createDataFrame(homes, "cell int, first int, spread int"))
    index = placed.join(home, "cell").select(
        "vec_id", "label", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("spread"))).cast("int").alias("block"))

    anchors = (placed.filter("is_anchor").select(*(F.col(c).alias(c) for c in ("vec_id", "label", "vector")),
                                                 F.xxhash64("vec_id", "label", "vector").alias("anchor_key"))
               .dropDuplicates(["vec_id", "anchor_key"]))
    anchor_blocks = math.ceil(anchor_count / ANCHOR_ROWS)
    anything = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    nearest = materialize(_search(index, anchors.withColumn("wishes", anything), books, blocks, anchor_blocks, True, positives)
                          .select("anchor_id", "anchor_key", F.struct("place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).alias("positive"))
                          .groupBy("anchor_id", "anchor_key").agg(F.sort_array(F.collect_list("positive")).alias("positives")), "negatives-positives")
    window = lambda p: F.struct(F.ceil(p["positive_score"] * lowest_percent / 100).cast("long").alias("low"),
                                F.floor(p["positive_score"] * highest_percent / 100).cast("long").alias("high"))
    wishing = anchors.join(nearest.withColumnRenamed("anchor_id", "vec_id"), ["vec_id", "anchor_key"]).select(
        "vec_id", "anchor_key", "label", "vector", F.transform("positives", window).alias("wishes"))
    hard = _search(index, wishing, books, blocks, anchor_blocks, False, negatives)
    return (hard.join(nearest, ["anchor_id", "anchor_key"]).withColumn("positive", F.get("positives", F.col("wish")))
            .select("anchor_id", "positive.positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive.positive_score", F.col("score").alias("negative_score")))
