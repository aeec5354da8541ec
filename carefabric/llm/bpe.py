"""Byte-level BPE: whole texts to token ids and back.

The pre-tokeniser splits a text into words.  New words are encoded together: the symbols of
all of them lie in one flat array, each round looks up every neighbouring pair by binary
search over the sorted pair keys, and every word merges its lowest-ranked pair.  A worker
remembers the words it has met, up to a bound.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefabric.llm.flat_text import text_slices

# The splitting pattern of byte-level BPE vocabularies.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 300_000
NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, content: str) -> None:
        file = json.loads(content)
        ids = file["model"]["vocab"]
        letters = _byte_letters()
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, k in ids.items():
            self.token_bytes[k] = bytes(letters[c] for c in token)
        for token, k in self.specials.items():
            self.token_bytes[k] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)


class Encoder:
    """Token ids of texts; remembers the ids of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.find_words = regex.compile(WORD).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True))) + ")").split \
            if vocabulary.specials else None
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, number of ids of each word)."""
        symbols = self.vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [np.zeros((2, 0), dtype=np.int64)]
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.vocabulary.pair_keys, pair), len(self.vocabulary.pair_keys) - 1)
            known = (self.vocabulary.pair_keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.vocabulary.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            active = lowest != NO_RANK
            done.append(np.array([owner[~active], symbols[~active]]))
            merge = (rank == lowest) & active
            # Of touching places, as in "aaa", every second one counts from the left.
            run_start = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), np.arange(len(merge)), 0))
            merge &= (np.arange(len(merge)) - run_start) % 2 == 0
            symbols = np.where(merge, self.vocabulary.merged[np.where(merge, rank, 0)], symbols)
            keep = active & ~np.append(False, merge[:-1])
            symbols, owner = symbols[keep], owner[keep]
        owner, symbols = np.concatenate(done, axis=1)
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text)."""
        if len(self.slots) > REMEMBERED_WORDS:
            self.forget()
        slots, known, used, counts = self.slots, len(self.slots), [], []
        new_slot = lambda word: slots.setdefault(word, len(slots))
        for text in texts:
            parts = self.split(text) if self.split else [text]
            words = self.find_words(parts[0])
            for special, part in zip(parts[1::2], parts[2::2]):
                words.append((special,))
                words += self.find_words(part)
            used.append(np.fromiter(map(new_slot, words), dtype=np.int64, count=len(words)))
            counts.append(len(words))
        new = list(slots)[known:] if len(slots) > known else []
        if new:
            plain = [w.encode() if isinstance(w, str) else b"" for w in new]
            ids, lengths = self.merge(plain)
            for k, word in enumerate(new):
                if not isinstance(word, str):
                    ids = np.insert(ids, lengths[:k].sum(), self.vocabulary.specials[word[0]])
                    lengths[k] = 1
            self.ids = np.append(self.ids, ids)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        words = np.concatenate(used) if used else np.zeros(0, dtype=np.int64)
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.append(0, np.cumsum(lengths))
        places = np.repeat(self.starts[words] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[places], np.diff(ends[np.append(0, np.cumsum(counts)).astype(np.int64)])


def _vocabulary_text(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """docs with `token_ids`, the ids of the whole text; other columns stay.

    tokenizer is the path of a byte-level BPE file in the JSON format of public tokenizers, read
    on the driver; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.  Its special
    tokens are recognised inside texts.  A null or empty text has no ids; a column called
    token_ids is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(_vocabulary_text(tokenizer))
    docs = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(content.value))
        for batch in batches:
            column = batch.column("text")
            for first, end, _, _ in text_slices(column):
                ids, counts = encoder([t or "" for t in column.slice(first, end - first).to_pylist()])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Rows with `decoded`, the text of token_ids; a null list gives an empty text, broken UTF-8 its replacement character."""
    content = encoded.sparkSession.sparkContext.broadcast(_vocabulary_text(tokenizer))
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(Vocabulary(content.value).token_bytes, dtype=object)
        for batch in batches:
            column = batch.column("token_ids")
            texts = [b"".join(tokens[column[k].values.to_numpy()]).decode("utf-8", "replace") if column[k].is_valid else ""
                     for k in range(len(column))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Rows with token_ids and with text replaced by what they decode to, which is the same text."""
    return decode(encode(docs, tokenizer), tokenizer).withColumn("text", F.col("decoded")).drop("decoded")
