"""Language identification: known words first, ever shorter character n-grams for unseen ones.

Spark counts the words of labelled texts per language, and the n-grams of those words.  A
text's score in a language is the sum of its words' log frequencies there.  A word that the
model does not know is scored by its known n-grams of the longest length that has any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefabric.session import materialize

WORD = re.compile(r"[^\W\d_]+")
REMEMBERED_PIECES = 300_000


@dataclass(frozen=True)
class Training:
    """The bound of the sample that the model is fitted on; the model keeps all of its words and n-grams."""
    texts_per_language: int = 3000
    longest_gram: int = 4


class LanguageModel:
    """Log frequencies per language of words and n-grams."""

    def __init__(self, languages: list[str], counts: list[tuple[str, str, int, float]], longest_gram: int) -> None:
        """counts: (language, word or n-gram, n or 0 for words, count)."""
        self.languages = languages
        self.longest_gram = longest_gram
        place = {language: k for k, language in enumerate(languages)}
        found: list[dict[str, np.ndarray]] = [{} for _ in range(longest_gram + 1)]
        totals = np.ones((longest_gram + 1, len(languages)))
        for language, text, n, count in counts:
            found[n].setdefault(text, np.zeros(len(languages)))[place[language]] += count
            totals[n, place[language]] += count
        # Plain numbers: for a few languages, sums of them are much quicker than those of small arrays.
        self.tables: list[dict[str, list[float]]] = [
            {text: np.log((numbers + 0.5) / total).tolist() for text, numbers in table.items()} for table, total in zip(found, totals)]

    def word_score(self, word: str) -> list[float]:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        marked = f" {word} "
        for n in range(self.longest_gram, 0, -1):
            table = self.tables[n]
            found = [table[g] for g in (marked[k:k + n] for k in range(len(marked) - n + 1)) if g in table]
            if found:
                return [sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)


class Predictor(dict):
    """Row numbers of pieces of text between white space in a growing table of scores.

    A piece such as `l'eau,` scores as the sum of its words, so texts need no search for words.
    """

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)))

    def __missing__(self, piece: str) -> int:
        row = self[piece] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        words = [self.model.word_score(word) for word in WORD.findall(piece.lower())]
        self.scores[row] = words[0] if len(words) == 1 else [sum(scores) for scores in zip(*words)] if words else 0.0
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, its share of the probability); `und` for a text without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.model.languages:
            return "und", 0.0
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        pieces = text.split()
        rows = np.fromiter(map(self.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, settings: Training = Training()) -> LanguageModel:
    """Fit on (doc_id, text, lang); rows without text or lang teach nothing.

    At most about texts_per_language texts of each language are used, chosen by a hash of the
    id, so that the model and the work to fit it stay bounded for any corpus.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], settings.longest_gram)
    share = F.lit(1.0)
    for language, size in sizes.items():
        if size > settings.texts_per_language:
            share = F.when(F.col("lang") == language, settings.texts_per_language / size).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("text"))
             .filter("text != ''").groupBy("lang", "text").agg(F.count(F.lit(1)).alias("count")))
    words = materialize(words, "language-words")   # read twice
    marked = F.concat(F.lit(" "), "text", F.lit(" "))
    grams = words.select("lang", "count", marked.alias("word"), F.explode(F.sequence(F.lit(1), F.lit(settings.longest_gram))).alias("n"))
    grams = (grams.filter("length(word) >= n")
             .select("lang", "count", "word", "n", F.explode(F.expr("sequence(1, length(word) - n + 1)")).alias("at"))
             .groupBy("lang", "n", F.expr("substring(word, at, n)").alias("text")).agg(F.sum("count").alias("count")))
    entries = words.select("lang", "text", F.lit(0).alias("n"), F.col("count").cast("double")).unionByName(
        grams.select("lang", "text", "n", F.col("count").cast("double"))).toArrow()
    return LanguageModel(sorted(sizes), list(zip(*(column.to_pylist() for column in entries.columns))), settings.longest_gram)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and score, from the text alone; columns of those names are replaced.

    A null text or one without letters gets `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = Predictor(shared.value)
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType())]))
