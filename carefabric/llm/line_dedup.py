"""Removal of repeated lines: an exact set-similarity join over all lines of all documents.

A line is the set of its lower-cased words.  Lines with equal sets form one class.  Classes are
similar if their Jaccard similarity reaches the threshold, and of similar lines the later goes.

Words are ordered by rarity.  Two similar sets must share a word among the first few of each
(prefix filter), have sizes that allow the similarity (length filter), and leave enough words
behind the shared one (positional filter).  A 128-bit map of each set bounds the difference of a
pair from below, which rules most others out.  What remains is verified on the full sets.
Large families of similar lines first lose what resembles their earliest line, which they find by
the smallest hashes of their rarer words, so that no such family is compared pair by pair.  What is
lost still counts as an earlier line for the rest.  Everything is an expression over columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefabric.llm.columns import pack, unpack
from carefabric.session import materialize

CELLS = 1 << 17            # word counts are kept for so many groups of words
FAMILY_KEYS = 4            # chances of a line to meet the earliest line of its family
LARGE_FAMILY = 16          # smaller families are compared pair by pair
BROADCAST_ROWS = 1_000_000
MAPS = ("map_1", "map_2")  # the two halves of a set's map
LONG = (1 << 15) - 1       # sizes and places from here on count as this many, and longer sets skip the filters by place


def _words(line: Column) -> Column:
    return F.split(F.btrim(F.lower(line), F.lit(" \t\x0b\f\r")), r"[ \t-\r]+")


def _rarity(docs: DataFrame) -> Column:
    """An array with the magnitude of the count of each group of words, in steps of the square root of two.

    Most words are rare, so only small groups tell them from the others.  The counts cover all
    documents; their number is fixed, so they may pass through the driver.
    """
    words = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(CELLS - 1)).cast("int").alias("cell")).count()
    sizes = ["0"] * CELLS
    for cell, size in counts.select("cell", F.least(F.lit(63), F.ceil(2 * F.log2("count"))).cast("int")).collect():
        sizes[cell] = str(size)
    return F.split(F.lit(",".join(sizes)), ",").cast("array<bigint>")


def _word_set(line: Column, rarity: Column) -> Column:
    """Distinct words of a line as numbers that sort by rarity."""
    def number(word: Column) -> Column:
        hashed = F.xxhash64(word)
        return F.shiftleft(F.get(rarity, hashed.bitwiseAND(F.lit(CELLS - 1)).cast("int")), 57).bitwiseOR(F.shiftrightunsigned(hashed, 7))
    return F.sort_array(F.array_distinct(F.transform(_words(line), number)))


def _near(a: dict[str, Column], b: dict[str, Column], similarity: float) -> Column:
    """Sizes and maps allow the similarity: |A - B| + |B - A| <= (1 - t) / (1 + t) * (|A| + |B|)."""
    n, m = a["size"], b["size"]
    differing = sum(F.bit_count(a[m].bitwiseXOR(b[m])) for m in MAPS)
    return ((F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9)
            & (differing <= (1 - similarity) / (1 + similarity) * (n + m) + 1e-9))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with words, and their places."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .filter(F.btrim("line", F.lit(" \t\x0b\f\r")) != ""))


def _counted(rows: DataFrame) -> DataFrame:
    """A stored table, to be sent to every executor if its counted rows are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _later_of_similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Of each pair (a, b) of classes that is similar on the full sets, the class whose first line is later."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    members = materialize(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "line-members")
    wanted = materialize(classes.select("class", "first").join(_counted(members), "class"), "line-wanted")
    keys = wanted.select("class", "first", F.col("first.doc_id").alias("_id"), F.col("first.line_no").alias("_no"),
                         F.col("first.text_key").alias("_key"))
    holders = _counted(materialize(wanted.select(F.col("first.doc_id").alias("_id")).distinct(), "line-holders"))
    lines = _lines(docs.join(holders, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"))
    found = lines.join(_counted(keys), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("line_no") == F.col("_no")) & (F.col("text_key") == F.col("_key")))
    sets = materialize(found.select("class", "first", F.array_distinct(_words(F.col("line"))).alias("words")), "line-sets").dropDuplicates(["class"])
    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("first").alias("first_a"), F.col("words").alias("words_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("first").alias("first_b"), F.col("words").alias("words_b")), "b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = both.filter(shared >= similarity * (F.size("words_a") + F.size("words_b") - shared) - 1e-9)
    return similar.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("class")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, removed): the numbers of the lines to remove from each document that has any."""
    docs = docs.select("doc_id", "text")
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), (size - F.ceil(similarity * size - 1e-9) + 1).cast("int"))
    word_maps = [F.aggregate("words", F.lit(0).cast("long"), lambda m, w: m.bitwiseXOR(F.when(
        F.shiftright(w, 6).bitwiseAND(F.lit(1)) == half, F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int")))
        .otherwise(F.lit(0).cast("long")))).alias(name) for half, name in enumerate(MAPS)]
    rarer = F.slice("words", F.lit(1), F.ceil(size / 2).cast("int"))
    family_keys = F.array(*(F.array_min(F.transform(rarer, lambda w: F.xxhash64(w, F.lit(key)))) for key in range(FAMILY_KEYS)))
    measured = materialize(
        _lines(docs).select("doc_id", "text_key", "line_no", _word_set(F.col("line"), _rarity(docs)).alias("words"))
        .select("doc_id", "text_key", "line_no", F.xxhash64("words").alias("class"), size.alias("size"),
                *word_maps, F.transform(prefix, lambda w: w.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")).alias("prefix"), family_keys.alias("family")), "line-measures")
    order = F.struct("doc_id", "line_no", "text_key")
    classes = materialize(measured.groupBy("class").agg(F.min(F.struct(order.alias("first"), "size", *MAPS, "prefix", "family")).alias("c"))
                          .select("class", "c.*"), "line-classes")

    own, other = ({c: F.col(f"{name}.{c}") for c in ("class", "size", *MAPS)} for name in "xy")
    large = materialize(classes.select(F.explode("family").alias("word")).groupBy("word").count()
                        .filter(F.col("count") >= LARGE_FAMILY).select("word"), "line-families")
    met = materialize(classes.select("class", F.col("first.doc_id").alias("doc_id"), "size", *MAPS, F.explode("family").alias("word"))
                      .join(_counted(large), "word"), "line-relatives")
    earliest = met.groupBy("word").agg(F.min(F.struct("doc_id", "class", "size", *MAPS)).alias("e")).select("word", "e.*")
    family = (met.alias("x").join(earliest.alias("y"), "word").filter((own["class"] != other["class"]) & _near(own, other, similarity))
              .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))
    removed = materialize(_later_of_similar(family, classes, docs, similarity), "line-family")

    # A row per word of a prefix is the bulk of what is shuffled, so word, place, size and whether
    # the class is removed already share a number.  Both sides read one shuffle: what only concerns
    # y also names x, to stay behind it.
    gone = F.when(F.col("gone"), F.lit(LONG + 1)).otherwise(F.lit(0)).cast("long")
    entries = (classes.join(_counted(removed).withColumn("gone", F.lit(True)), "class", "left")
               .select("class", "size", *MAPS, gone.alias("gone"), F.posexplode("prefix").alias("place", "word"))
               .select("class", *MAPS, F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.shiftleft(F.least("place", F.lit(LONG)).cast("long"), 16))
                       .bitwiseOR(F.col("gone")).bitwiseOR(F.least("size", F.lit(LONG)).cast("long")).alias("entry")))

    def side(name: str) -> dict[str, Column]:
        entry = F.col(f"{name}.entry")
        return {"word": F.shiftrightunsigned(entry, 32), "place": F.shiftrightunsigned(entry, 16).bitwiseAND(F.lit(LONG)),
                "size": entry.bitwiseAND(F.lit(LONG)), "gone": entry.bitwiseAND(F.lit(LONG + 1)), **{m: F.col(f"{name}.{m}") for m in MAPS}, "class": F.col(f"{name}.class")}

    x, y = side("x"), side("y")
    # x is the larger set of a pair.  Fewer of the smaller set's words can be the first shared one.
    larger = (x["size"] > y["size"]) | (x["size"] == y["size"]) & (x["class"] != y["class"])
    both_share = 2 * similarity / (1 + similarity)
    first_shared = y["place"] <= F.least(x["size"], y["size"]) - F.ceil(both_share * F.least(x["size"], y["size"]) - 1e-9)
    least_shared = F.ceil(both_share / 2 * (x["size"] + y["size"]) - 1e-9)
    enough_left = F.least(x["size"] - x["place"], y["size"] - y["place"]) >= least_shared - F.least(x["place"], y["place"])
    possible = ((x["size"] == LONG) | first_shared & enough_left) & (x["gone"].bitwiseAND(y["gone"]) == 0)
    pairs = (entries.alias("x").join(entries.alias("y"), (x["word"] == y["word"]) & larger & possible & _near(x, y, similarity))
             .select(F.least(x["class"], y["class"]).alias("a"), F.greatest(x["class"], y["class"]).alias("b")))
    removed = removed.unionByName(_later_of_similar(pairs, classes, docs, similarity)).distinct().withColumn("gone", F.lit(True))

    fate = classes.select("class", "first").join(removed, "class", "left")
    return (measured.select("doc_id", "text_key", "line_no", "class").join(fate, "class")
            .filter(F.col("gone") | (order != F.col("first")))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("removed")))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """docs with text cut to the lines that repeat no earlier one, and n_lines and n_removed.

    Earlier means a smaller doc_id, or higher up in the same text.  Lines without words stay.  A
    null text stays null.  Rows with equal doc_id and text are one document and get equal results;
    a missing doc_id comes first.  Columns called n_lines and n_removed are replaced.
    """
    found = _counted(materialize(repeated_lines(docs, similarity).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed"), "line-removed"))
    joined = pack(docs, "doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("removed", k)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    counted = joined.select("doc_id", text.alias("text"), "others",
                            F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"),
                            F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"))
    return unpack(counted, docs, "n_lines", "n_removed")
