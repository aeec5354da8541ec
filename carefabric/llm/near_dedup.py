"""Near-duplicate documents: banded MinHash candidates, odd-sketch screening, exact confirmation.

1. Each text becomes the set of its word shingles.  Texts with equal sets form one class,
   and everything below works on classes, so thousands of copies cost as much as one.
2. Each class gets MinHash samples.  Bands of samples put likely pairs into a common bucket.
   The samples are also folded into an odd sketch, a bitmap that holds the parity of the
   samples hashed to each bit; the bits in which two sketches differ estimate a high
   similarity precisely.  Inside a bucket the sketches link what may be similar enough, with
   one link per class at most instead of all pairs.
3. The linked classes form clusters, which hold every pair found but also false ones.  Each
   cluster's texts come together once, and full shingle sets decide which classes are linked.
   A cluster too large for one task is dealt into blocks.  Blocks are then joined through
   their best-connected members, and only what is still apart is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefabric.llm.columns import pack, unpack
from carefabric.llm.flat_text import SPACED_WORD, WordHasher, mixed, text_slices, word_bounds
from carefabric.operators.graph import connected_components
from carefabric.session import materialize

BUCKET_ROWS = 4000          # classes of a bucket that one task compares by their sketches
BLOCK_CLASSES = 2000        # classes, and shingles, of a cluster that one task compares in full
BLOCK_SHINGLES = 1_000_000
BROADCAST_ROWS = 1_000_000  # a counted table of ids up to this length is sent to every task


@dataclass(frozen=True)
class Settings:
    """Similarity is |A & B| / |A | B| in percent, over sets of `shingle_words`-word shingles.

    With 24 bands of 5 samples, a pair at 80 % shares no band in 1 of 14,000 cases; links
    through other copies make a lost group member rarer still.
    """
    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5
    sketch_bits: int = 512

    @property
    def most_differing_bits(self) -> int:
        """Differing sketch bits that a pair at the threshold exceeds with a chance below 1e-6."""
        samples = self.bands * self.rows
        apart = 1 - self.percent / 100
        flips = 2 * samples * apart
        mean = self.sketch_bits / 2 * (1 - (1 - 2 / self.sketch_bits) ** flips)
        spread = 2 * (samples * apart * (1 - apart)) ** 0.5 + flips ** 0.5 / 3
        return int(mean + 5 * spread)


class ShingleSets:
    """Distinct 64-bit shingle hashes of texts; a text shorter than a shingle is one shingle."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.hash_words = WordHasher()
        self.factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, hashes sorted within each row, row offsets)."""
        for first, end, data, offsets in text_slices(texts):
            starts, ends, rows = word_bounds(data, offsets, SPACED_WORD)
            hashes = np.append(self.hash_words(data, starts, ends), np.zeros(self.words, dtype=np.uint64))
            shingles = np.zeros(len(starts), dtype=np.uint64)
            for k, factor in enumerate(self.factors):
                shingles += hashes[k:k + len(starts)] * factor
            shingles = mixed(shingles)
            counts = np.diff(rows)
            full = np.where(counts >= self.words, counts - self.words + 1, np.minimum(counts, 1))
            for r in np.flatnonzero((counts > 0) & (counts < self.words)):
                few = hashes[rows[r]:rows[r + 1]]
                shingles[rows[r]] = mixed(np.array([(few * self.factors[:len(few)]).sum() + np.uint64(len(few))]))[0]
            bounds = np.concatenate([[0], np.cumsum(full)])
            keep = np.repeat(rows[:-1] - bounds[:-1], full) + np.arange(bounds[-1])
            shingles = shingles[keep]
            for a, b in zip(bounds[:-1], bounds[1:]):
                shingles[a:b].sort()
            new = np.ones(len(shingles), dtype=bool)
            new[1:] = shingles[1:] != shingles[:-1]
            new[bounds[:-1][full > 0]] = True
            yield first, end, shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """doc_id, text_key, n_shingles, class_hi, class_lo, bands, sketch for every row of docs."""
    samples = settings.bands * settings.rows
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    places = rng.integers(1, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words = settings.sketch_bits // 64

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(settings.shingle_words)
        for batch in batches:
            for first, end, hashes, offsets in sets(batch.column("text")):
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                starts = offsets[:-1][some]
                least = np.zeros((samples, end - first), dtype=np.uint64)
                digest = np.zeros((2, end - first), dtype=np.uint64)
                sketch = np.zeros((end - first, words), dtype=np.uint64)
                if len(some):
                    for k in range(samples):
                        least[k, some] = np.minimum.reduceat(hashes * factors[k], starts)
                        bit = mixed((least[k] + np.uint64(k)) * places[k]) >> np.uint64(64 - settings.sketch_bits.bit_length() + 1)
                        sketch[np.arange(end - first), (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
                    digest[0, some] = np.add.reduceat(hashes, starts)
                    digest[1, some] = np.add.reduceat(mixed(hashes), starts)
                bands = np.zeros((end - first, settings.bands), dtype=np.uint64)
                for band in range(settings.bands):
                    for k in range(band * settings.rows, (band + 1) * settings.rows):
                        bands[:, band] = mixed(bands[:, band] + least[k] * places[k])
                    bands[:, band] += np.uint64(band)
                flat = pa.array(bands.reshape(-1).view(np.int64))
                row_ends = pa.array(np.arange(0, len(flat) + 1, settings.bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), batch.column("text_key").slice(first, end - first),
                    pa.array(sizes.astype(np.int64)), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                    pa.ListArray.from_arrays(row_ends, flat),
                    pa.array([row.tobytes() for row in sketch], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "class_hi", "class_lo", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, class_hi long, class_lo long, bands array<long>, sketch binary")


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys together and sorted, in as many partitions as a shuffle has.

    The number is fixed because comparing takes long for few bytes, which adaptive
    execution would pack into too few tasks.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, over batches sorted by the keys; many small groups come per batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        starts = _group_starts(table, keys)
        for a, b in zip(starts[:-1], starts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1]) if len(starts) else None
    if rest is not None and len(rest):
        yield rest


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.ones(len(table), dtype=bool)
    if len(table):
        new[1:] = False
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def spread_out(n: int, reached_by) -> Iterator[tuple[int, int, int]]:
    """(start, member, links of the member) for every component of n nodes.

    reached_by(node) tells which nodes it is linked with; asking ends once all are reached.
    """
    waiting = np.ones(n, dtype=bool)
    left = n
    for start in range(n):
        if not waiting[start]:
            continue
        waiting[start] = False
        left -= 1
        queue = [start]
        while queue:
            node = queue.pop()
            links = 0
            if left:
                linked = reached_by(node)
                links = int(linked.sum())
                new = np.flatnonzero(linked & waiting)
                waiting[new] = False
                left -= len(new)
                queue.extend(new.tolist())
            yield start, node, links


def candidate_links(classes: DataFrame, settings: Settings) -> DataFrame:
    """(node, value): classes under a common value may be similar.  One row per class and bucket at most."""
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("bucket_rows")).filter("bucket_rows > 1")
    shared = rows.join(counts, "bucket")
    # The clusters may hold false links, so a bucket too large for one task is linked as a whole.
    large = shared.filter(F.col("bucket_rows") > BUCKET_ROWS).select("node", F.col("bucket").alias("value"))
    most = settings.most_differing_bits

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["bucket"]):
            nodes = group.column("node").to_numpy()
            bits = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(nodes), -1)
            near = lambda k: np.bitwise_count(bits ^ bits[k]).sum(axis=1, dtype=np.int64) <= most
            start, node, _ = np.array(list(spread_out(len(nodes), near))).T
            linked = np.bincount(start, minlength=len(nodes))[start] > 1
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[node[linked]]), pa.array(nodes[start[linked]])], ["node", "value"])

    small = (shared.filter(F.col("bucket_rows") <= BUCKET_ROWS).select("bucket", "node")
             .join(classes.select("node", "sketch"), "node"))
    small = by_key(small, "bucket").mapInArrow(link, "node long, value long")
    return small.unionByName(large)


class SharedShingles:
    """Full comparison of shingle sets through lists of the texts that hold each shingle."""

    def __init__(self, texts: pa.Array, settings: Settings) -> None:
        parts = [(h.copy(), np.diff(o)) for _, _, h, o in ShingleSets(settings.shingle_words)(texts)]
        self.percent = settings.percent
        self.sizes = np.concatenate([s for _, s in parts])
        _, self.terms = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.holders = owners[np.argsort(self.terms, kind="stable")]
        self.lists = np.concatenate([[0], np.cumsum(np.bincount(self.terms))])

    def linked_with(self, k: int) -> np.ndarray:
        terms = self.terms[self.offsets[k]:self.offsets[k + 1]]
        lengths = self.lists[terms + 1] - self.lists[terms]
        ends = np.cumsum(lengths)
        at = np.repeat(self.lists[terms] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        shared = np.bincount(self.holders[at], minlength=len(self.sizes))
        return 100 * shared >= self.percent * (self.sizes + self.sizes[k] - shared)


def linked_in_groups(members: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Members (keys, node, text) with `part`, the smallest node linked to it within its group, and its links."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, keys):
            nodes, first = np.unique(group.column("node").to_numpy(), return_index=True)
            texts = group.column("text").take(pa.array(first)).combine_chunks()
            sets = SharedShingles(texts, settings)
            start, node, links = np.array(list(spread_out(len(nodes), sets.linked_with))).T
            keys_of = [pa.array(np.full(len(node), group.column(k)[0].as_py())) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [*keys_of, pa.array(nodes[node]), pa.array(nodes[start]), pa.array(links)], [*keys, "node", "part", "links"])

    return by_key(members.select(*keys, "node", "text"), *keys).mapInArrow(
        compare, ", ".join(f"{k} long" for k in keys) + ", node long, part long, links long")


def confirmed_parts(clusters: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """(node, part): classes with equal part are linked, directly or through others, by full shingle sets.

    clusters has node, cluster and n_shingles; texts has node and text.
    """
    spark = clusters.sparkSession
    sizes = clusters.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    in_blocks = materialize(linked_in_groups(placed.join(texts, "node"), ["cluster", "block"], settings)
                            .join(sizes, "cluster"), "block-parts")
    parts = in_blocks.select("node", "part")
    split = in_blocks.filter("blocks > 1")
    if split.isEmpty():
        return parts
    # Join the largest parts of a cluster's blocks through their best-connected members.
    part_sizes = split.groupBy("cluster", "block", "part").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("node", F.struct("links", "node")).alias("node"))
    centres = part_sizes.groupBy("cluster", "block").agg(F.max_by(F.struct("node", "part"), F.struct("n", "part")).alias("c"))
    centres = centres.select("cluster", "c.*").join(texts, "node")
    centre_parts = linked_in_groups(centres, ["cluster"], settings)
    merged = materialize(split.join(centre_parts.join(centres.select("node", F.col("part").alias("own")), "node")
                                    .select(F.col("own").alias("part"), F.col("part").alias("joined")), "part", "left")
                         .withColumn("part", F.coalesce("joined", "part")).drop("joined"), "joined-parts")
    # Whatever is outside a cluster's largest part is compared with all of the cluster's blocks.
    main = (merged.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("main")))
    apart = merged.join(main, "cluster").filter("part != main").drop("main")
    chunks = apart.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).alias("chunks"))
    left = merged.join(chunks, "cluster").select("cluster", "block", "node", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    right = apart.join(chunks, "cluster").select("cluster", "node", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    across = linked_in_groups(left.unionByName(right).distinct().join(texts, "node"), ["cluster", "block", "chunk"], settings)
    ties = (merged.select("node", F.col("part").alias("value"))
            .unionByName(across.select("node", F.col("part").alias("value")))
            .unionByName(across.select(F.col("part").alias("node"), F.col("part").alias("value")))
            .unionByName(merged.select(F.col("part").alias("node"), F.col("part").alias("value"))))
    joined = connected_components(ties, spark)
    return (in_blocks.filter("blocks = 1").select("node", "part")
            .unionByName(joined.select("node", F.col("label").alias("part"))))


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text, ...).

    component_id is the smallest doc_id that similar texts lead to, itself included, and a row
    is kept if it has that doc_id.  A text without words, or null, is linked with nothing.
    Rows without doc_id take part; where a whole group has none, component_id is null and none
    is kept.  Rows repeated with one doc_id get equal results.  Other columns are ignored.
    """
    spark = docs.sparkSession
    signed = materialize(signatures(docs, settings), "near-signatures")
    worded = signed.filter("n_shingles > 0")
    classes = materialize(
        worded.groupBy("class_hi", "class_lo").agg(
            F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
            F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"))
        .withColumn("node", F.xxhash64("class_hi", "class_lo")), "near-classes")
    clusters = connected_components(candidate_links(classes, settings), spark).withColumnRenamed("label", "cluster")
    clusters = materialize(clusters.join(classes, "node").select("node", "cluster", "n_shingles", "sample.*"), "near-clusters")
    wanted = clusters.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    if clusters.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
             .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
             .select("node", "text"))
    parts = confirmed_parts(clusters, texts, settings)
    least = (parts.join(classes.select("node", "least_id"), "node")
             .groupBy("part").agg(F.min("least_id").alias("component_id")))
    labelled = classes.join(parts.join(least, "part"), "node", "left").select(
        "class_hi", "class_lo", F.when(F.col("part").isNull(), F.col("least_id")).otherwise(F.col("component_id")).alias("component_id"))
    result = signed.select("doc_id", "n_shingles", "class_hi", "class_lo").join(labelled, ["class_hi", "class_lo"], "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (result.select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def keep_one_of_each(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """docs with one document of each group of near duplicates, the one with the smallest doc_id.

    Texts without words stay, and so do clean documents.  A row without doc_id stays only where
    its group has no row with one.  Of rows that repeat both doc_id and text, one stays.
    """
    # Stands in for a missing id, and is larger than real ones.
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    known = pack(docs, "doc_id", "text").withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), stand_in))
    found = materialize(near_duplicates(known.select(F.col("_id").alias("doc_id"), "text"), settings), "near-found")
    gone = found.filter("not kept").select(F.col("doc_id").alias("_id"), F.lit(True).alias("_gone")).distinct()
    if gone.count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    left = known.join(gone, "_id", "left_anti")
    if not found.groupBy("doc_id").count().filter("count > 1").isEmpty():
        left = left.dropDuplicates(["_id", "text"])
    return unpack(left, docs)
