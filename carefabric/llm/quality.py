"""Quality rules: fixed limits, and robust multivariate outliers per language and source.

Each text gets statistics such as the shares of symbols and of repeated words.  For every
language and source the minimum-covariance-determinant method estimates where the bulk of the
texts lies: it starts from medians and quartiles, then again and again takes the three quarters
of the texts nearest to the centre and computes centre and covariance from these alone.  A text
whose Mahalanobis distance from the bulk is beyond a limit is an outlier.

Everything is an expression over columns; the estimates are sums that Spark aggregates in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefabric.llm.columns import pack, unpack
from carefabric.session import materialize

SPACE = r" \t-\r"
# Statistic and the spread that counts as normal even where most texts are alike.
FEATURES = {
    "word_length": 0.1,       # logarithm of the mean word length
    "symbol_share": 0.02,     # of the characters in words
    "loud_share": 0.04,       # upper-case letters and exclamation or question marks
    "dup_line_share": 0.1,    # of the lines
    "repeat_share": 0.1,      # of the words
}
CORE_SHARE = 0.75
# The nearest three quarters of normal data in five dimensions vary less than all of it, by this factor.
CORE_CORRECTION = 1.41
MOST_STEPS = 8
PRIOR_ROWS = 20   # weight of a language's estimate in that of each of its sources
# Squared distance; normal data in five dimensions exceeds it once in 10,000 cases.
FARTHEST = 25.7


def let(value: Column, body) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in an array of words."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def count_sorted(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, k: F.coalesce(F.when(k > 0, F.get(windows, k - 1)["h"] == w["h"]), F.lit(False))
                         | F.coalesce(F.get(windows, k + 1)["h"] == w["h"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def count(hashes: Column) -> Column:
        located = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(located), count_sorted))

    def windows_of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return let(F.transform(starts, lambda k: F.xxhash64(F.get(w, k), F.get(w, k + 1), F.get(w, k + 2))), count)

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(windows_of(w)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts for a text; null counts as empty.  Words are what white space separates."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    in_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return {"counts": counts, "in_lines": in_lines, "n_symbols": only("#*$%&|<>"), "n_loud": only(r"\p{Lu}!?"),
            "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long")}


def _distance(shifted: list[Column], lower: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance from differences to the centre and the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, x in enumerate(shifted):
        solved.append((x - sum((lower[i][j] * solved[j] for j in range(i)), F.lit(0.0))) / lower[i][i])
    return sum((z * z for z in solved), F.lit(0.0))


def _factored(shape: DataFrame, features: dict[str, float]) -> DataFrame:
    """shape with the Cholesky factor l_* of each covariance c_*, and the logarithm of its determinant."""
    names = list(features)
    for j in range(len(names)):
        rest = {i: F.col(f"c_{i}_{j}") * CORE_CORRECTION + (features[names[i]] ** 2 if i == j else 0)
                - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0)) for i in range(j, len(names))}
        shape = shape.withColumn(f"l_{j}_{j}", F.sqrt(rest[j]))
        shape = shape.withColumns({f"l_{i}_{j}": rest[i] / F.col(f"l_{j}_{j}") for i in range(j + 1, len(names))})
    return shape.withColumn("volume", 2 * sum((F.log(f"l_{j}_{j}") for j in range(len(names))), F.lit(0.0)))


def _steadied(shape: DataFrame, size: int) -> DataFrame:
    """Means m_* and covariances c_* per language and source, each with PRIOR_ROWS rows like all of its language.

    A language in turn leans on all languages.  So a source of few texts has nearly the estimate of
    its language, and a large one nearly its own.
    """
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    moments = {**{f"m_{i}": F.col(f"m_{i}") for i in range(size)}, **{f"s_{i}_{j}": F.col(f"c_{i}_{j}") + F.col(f"m_{i}") * F.col(f"m_{j}") for i, j in pairs}}
    own = shape.select("lang", "source", "n", *(m.alias(name) for name, m in moments.items()))
    languages = own.groupBy("lang").agg(F.sum("n").alias("lang_n"), *(F.sum(F.col("n") * F.col(m)).alias(m) for m in moments))
    everything = Window.partitionBy()   # one row per language
    languages = languages.select("lang", *(((F.col(m) + PRIOR_ROWS * F.sum(m).over(everything) / F.sum("lang_n").over(everything))
                                            / (F.col("lang_n") + PRIOR_ROWS)).alias(f"lang_{m}") for m in moments))
    mixed = own.join(languages, "lang").select("lang", "source", *(
        ((F.col("n") * F.col(m) + PRIOR_ROWS * F.col(f"lang_{m}")) / (F.col("n") + PRIOR_ROWS)).alias(m) for m in moments))
    return mixed.select("lang", "source", *(f"m_{i}" for i in range(size)),
                        *((F.col(f"s_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")).alias(f"c_{i}_{j}") for i, j in pairs))


def bulk_of_groups(rows: DataFrame, features: dict[str, float]) -> DataFrame:
    """Where the bulk of the rows of each language and source lies: means m_* and Cholesky factors l_*.

    features names columns and the least standard deviation assumed for each.  rows should be a stored
    table, since every step reads them.  The steps end when no determinant falls by more than a
    fiftieth, or after MOST_STEPS.
    """
    names, group = list(features), ["lang", "source"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    # Small tables are stored before they are joined: their size is known then, and plans stay short.
    bulk = materialize(rows.groupBy(*group).agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{n}") for n in names)), "quality-quartiles")
    distance = sum((F.pow((F.col(n) - F.col(f"q_{n}")[1]) / ((F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349 + least), F.lit(2))
                    for n, least in features.items()), F.lit(0.0))
    for step in range(MOST_STEPS):
        near = rows.join(bulk, group).select(*group, *names, distance.alias("distance"))
        limits = materialize(near.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "quality-limits")
        shape = near.join(limits, group).filter("distance <= limit").groupBy(*group).agg(
            F.count(F.lit(1)).alias("n"), *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        steadied = materialize(_steadied(materialize(shape, "quality-shape"), len(names)), "quality-steadied")
        found = materialize(_factored(steadied, features), "quality-bulk")
        settled = step and found.join(bulk.select(*group, F.col("volume").alias("before")), group).filter("volume < before - 0.02").isEmpty()
        bulk, distance = found, mahalanobis(names)
        if settled:
            break
    return bulk


def mahalanobis(names: list[str]) -> Column:
    """Squared distance of a row from the bulk of its group."""
    return _distance([F.col(n) - F.col(f"m_{i}") for i, n in enumerate(names)], [[F.col(f"l_{i}_{j}") for j in range(i + 1)] for i in range(len(names))])


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, the counts, base_failed, distance and kept for every row of docs.

    A text of fewer than 50 words, or with more than half of its words in repeated windows, fails
    outright.  Others fail if they lie too far from the bulk of their language and source.  The bulk of a
    source with few texts is mostly that of its language.  A null language or source counts as an
    empty one, a null text as an empty text.  Equal rows get equal verdicts.
    """
    measured = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("lang", F.lit("")).alias("lang"),
                           F.coalesce("source", F.lit("")).alias("source"), *(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    measured = measured.select("*", "counts.*", "in_lines.*").drop("counts", "in_lines")
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))
    measured = materialize(measured.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))), "symbol_share": share("n_symbols", "word_chars"),
        "loud_share": share("n_loud", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words")}), "quality-statistics")
    bulk = bulk_of_groups(measured.filter("not base_failed"), FEATURES)
    distance = F.when(~F.col("base_failed"), mahalanobis(list(FEATURES)))
    counts = ["doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (measured.join(bulk, ["lang", "source"], "left").select(*counts, distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= FARTHEST)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs that `judge` keeps, with the columns of docs."""
    rejected = judge(docs).filter("not kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    packed = pack(docs, "doc_id", "text")
    return unpack(packed.join(rejected, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_anti"), docs)
