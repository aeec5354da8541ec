"""Benchmark decontamination with a generalised suffix automaton of the test items.

Items and documents are compared as sequences of lower-cased words.  The automaton accepts
every run of words of every item; reading a document word by word it tells the longest run
that ends there and occurs in an item.  Words that no item holds end every run, so the
automaton only reads the stretches between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefabric.llm.columns import pack, unpack
from carefabric.llm.flat_text import ALPHANUMERIC_WORD, WordHasher, text_slices, word_bounds

WINDOW = 10                  # consecutive item words that count as leaked
AUTOMATON_WORDS = 1_000_000  # benchmark words in one automaton; more items make more automata


class ItemAutomaton:
    """Suffix automaton over the word ids of items; shorter items than a window match as a whole."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int) -> None:
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(w for _, w in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items if len(w)]
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        for _, sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for item, sequence in sequences:
            state = 0
            for word in sequence:
                state = self.next[state][word]
                at = state
                while at > 0 and item not in self.items[at]:
                    self.items[at].add(item)
                    at = self.link[at]
            if len(sequence) < window:
                self.whole[state].append((len(sequence), item))
        # A state also ends the short items that its suffixes end.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[max(self.link[state], 0)]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.length[there] == self.length[last] + 1 else self._split(last, there, word)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            self.link[state] = there if self.length[there] == self.length[last] + 1 else self._split(last, there, word)
        return state

    def _split(self, last: int, there: int, word: int) -> int:
        """Part the runs of `there` that are no longer than what `last` leads to."""
        part = self._state(dict(self.next[there]), self.length[last] + 1, self.link[there])
        self.link[there] = part
        while last >= 0 and self.next[last].get(word) == there:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def read(self, words: list[int]) -> tuple[np.ndarray, set[str]]:
        """(which words lie inside a leaked window, items with such a window)."""
        hit, found, ends = np.zeros(len(words), dtype=bool), set(), set()
        following, link, length, window = self.next, self.link, self.length, self.window
        state = run = 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                run = length[state]
            state = following[state].get(word, 0)
            run = run + 1 if state else 0
            if run >= window:
                hit[i - run + 1:i + 1] = True
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                ends.add(at)
            for size, item in self.whole[state]:
                if size <= run:
                    hit[i - size + 1:i + 1] = True
                    found.add(item)
        return hit, found.union(*(self.items[at] for at in ends))

    def scan(self, data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, set[str]]]:
        """(row, number of words, numbers of its leaked words, items) for every row."""
        starts, ends, rows = word_bounds(data, offsets, ALPHANUMERIC_WORD)
        counts = np.diff(rows)
        leaks: dict[int, tuple[list[np.ndarray], set[str]]] = {}
        if len(self.vocabulary):
            hashes = hasher(data, starts, ends)
            ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            edge = np.concatenate([self.vocabulary[ids] != hashes, [True]])
            # Stretches of item words within one row, long enough for some window.
            row_of = np.append(np.repeat(np.arange(len(counts)), counts), -1)
            first = np.flatnonzero(~edge[:-1] & (np.append(True, edge[:-2]) | (np.diff(row_of[:-1], prepend=-1) != 0))) if len(hashes) else []
            last = np.flatnonzero(~edge[:-1] & (edge[1:] | (row_of[1:] != row_of[:-1])))
            for a, b in zip(first, last):
                if b - a + 1 >= self.shortest:
                    hit, items = self.read(ids[a:b + 1].tolist())
                    if items:
                        row = int(row_of[a])
                        places, names = leaks.setdefault(row, ([], set()))
                        places.append(np.flatnonzero(hit) + a - rows[row])
                        names |= items
        for row, count in enumerate(counts):
            places, names = leaks.get(row, ([], set()))
            yield row, int(count), np.concatenate(places) if places else np.zeros(0, dtype=np.int64), names


def _item_blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items of the benchmark with their word hashes, in blocks of bounded length."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * AUTOMATON_WORDS)
    hasher = WordHasher()
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        texts = pa.array([r["text"] for r in rows], pa.string())
        found = []
        for first, end, data, offsets in text_slices(texts):
            starts, ends, bounds = word_bounds(data, offsets, ALPHANUMERIC_WORD)
            hashes = hasher(data, starts, ends)
            found += [(rows[first + k]["item_id"], hashes[bounds[k]:bounds[k + 1]]) for k in range(end - first)]
        yield found


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs with n_words, leaked_words (numbers of the words inside a leaked window) and leaked_items.

    A window is `window` consecutive words of an item, or a whole shorter item.  Null and empty
    texts have no words, items without words or item_id match nothing, and columns of docs with
    the three new names are replaced.
    """
    added = [T.StructField("n_words", T.LongType()), T.StructField("leaked_words", T.ArrayType(T.LongType())),
             T.StructField("leaked_items", T.ArrayType(T.StringType()))]
    names = [f.name for f in added]
    docs = docs.drop(*names).withColumns(
        {"n_words": F.lit(0).cast("long"), "leaked_words": F.array().cast("array<bigint>"), "leaked_items": F.array().cast("array<string>")})
    schema = T.StructType([*(f for f in docs.schema.fields if f.name not in names), *added])
    spark = docs.sparkSession
    for items in _item_blocks(benchmark, window):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton, hasher = ItemAutomaton(shared.value, window), WordHasher()
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column("text")):
                    rows = batch.slice(first, end - first)
                    before = rows.column("leaked_words"), rows.column("leaked_items")
                    counts, words, found = [], [], []
                    for row, count, places, items in automaton.scan(data, offsets, hasher):
                        counts.append(count)
                        words.append(np.union1d(places, before[0][row].values.to_numpy()).astype(np.int64) if len(before[0][row]) else places)
                        found.append(sorted(items.union(before[1][row].as_py())))
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(f.name) for f in schema.fields[:-3]), pa.array(counts, pa.int64()),
                         pa.array(words, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))], schema.names)

        docs = docs.mapInArrow(run, schema)
    return docs


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_leaked: float = 0.5) -> DataFrame:
    """docs without the leaked passages; a document of which more than `most_leaked` leaked goes as a whole.

    A passage goes from its first to its last word, with a line break in its place.  Clean
    documents stay as they are, as do null and empty texts.
    """
    packed = pack(docs, "doc_id", "text")
    columns = packed.columns
    found = find_leaks(packed, benchmark, window)
    found = found.filter(F.size("leaked_words") <= most_leaked * F.col("n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaked, texts = batch.column("leaked_words"), batch.column("text").to_pylist()
            for row in np.flatnonzero(np.diff(leaked.offsets.to_numpy())):
                data = np.frombuffer(texts[row].encode(), dtype=np.uint8)
                starts, ends, _ = word_bounds(data, np.array([0, len(data)]), ALPHANUMERIC_WORD)
                words = leaked[row].values.to_numpy()
                first = words[np.flatnonzero(np.diff(words, prepend=-2) != 1)]
                last = words[np.flatnonzero(np.diff(words, append=words[-1] + 2) != 1)]
                bounds = np.concatenate([[0], np.column_stack([starts[first], ends[last]]).reshape(-1), [len(data)]])
                texts[row] = "\n".join(data[a:b].tobytes().decode() for a, b in zip(bounds[::2], bounds[1::2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns)

    return unpack(found.mapInArrow(cut, packed.schema), docs)
