"""Record linkage: entries of a directory linked to known facilities by name, street, town and postal code.

How much each field counts is learned from the data, without known pairs (expectation-maximisation over
the Fellegi-Sunter model).  How often a field agrees by chance follows from the counts of its values; how
often it agrees for true pairs is estimated in turns with the probability of each candidate.

Fields that an entry lacks are left out on both sides, so facilities which differ only there are one
candidate standing for several.  Candidates share the first two letters of all name words, and two
more fields where both sides have them; so neither a common name nor a common town is compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefabric.operators.matching import plain_words
from carefabric.session import as_dealt, materialize

PLACE = ("street", "town", "postal")
FIELDS = ("name", *PLACE)
ROWS_DEALT = 100_000   # rows of both tables that a task compares; each has several keys there


@dataclass(frozen=True)
class Weights:
    """Share of agreement per field for true pairs and by chance, the share of entries with a partner, and the facilities."""
    agree: dict[str, float]
    chance: dict[str, float]
    partnered: float
    facilities: int

    def odds(self, pair: Column) -> Column:
        """Odds that a candidate with these agreements (a struct of booleans, null where a side has no value) is the partner."""
        ratio = lambda f: F.when(pair[f], self.agree[f] / self.chance[f]).when(~pair[f], (1 - self.agree[f]) / (1 - self.chance[f])).otherwise(1.0)
        return reduce(mul, map(ratio, FIELDS)) / self.facilities

    @property
    def unpartnered_odds(self) -> float:
        return (1 - self.partnered) / self.partnered


def _comparable(rows: DataFrame) -> DataFrame:
    """Name words in any order, their beginnings, and the other fields as plain text; empty ones are null."""
    text = lambda c: F.nullif(F.array_join(plain_words(F.col(c)), " "), F.lit(""))
    rows = rows.select("id", F.sort_array(plain_words(F.col("name"))).alias("words"), *(text(c).alias(c) for c in PLACE))
    return rows.withColumn("start", F.array_join(F.sort_array(F.transform("words", lambda w: F.substring(w, 1, 2))), " "))


def _keys(kept: Column, known: bool) -> Column:
    """Hashes under which an entry and a facility meet: the start of the name with two other fields, or all there are."""
    has = {c: F.col(c).isNotNull() for c in PLACE}
    key = lambda *cs: F.xxhash64(kept, F.col("start"), F.lit("+".join(cs)), *map(F.col, cs))
    street, town, postal = PLACE
    # A facility with a street is found by it; the keys without one are for facilities that have none.
    few = {street: ~has[town] & ~has[postal], town: ~has[street] & ~has[postal], postal: ~has[street] & ~has[town]}
    found = [F.when(has[street] & has[town], key(street, town)), F.when(has[street] & has[postal], key(street, postal)),
             F.when(has[town] & has[postal] & (~has[street] if known else F.lit(True)), key(town, postal)),
             *(F.when(has[c] & (few[c] if known else F.lit(True)), key(c)) for c in PLACE), F.when(kept == 0, key())]
    return F.explode(F.array_compact(F.array(*found)))


def _candidates(entries: DataFrame, known: DataFrame) -> DataFrame:
    """(entry, id, same, pair): facilities an entry may mean, how many are alike in its fields, and which fields agree.

    All candidates of an entry share the start of its name, so both tables are dealt by it, a row each.  The many
    keys of each row are made and compared where it then lies.
    """
    bits = {c: 1 << i for i, c in enumerate(PLACE)}
    kept = reduce(Column.__add__, (F.when(F.col(c).isNotNull(), bit).otherwise(0) for c, bit in bits.items()))
    tasks = max((entries.count() + known.count()) // ROWS_DEALT, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = entries.select("entry", "words", "start", *PLACE).repartition(tasks, "start").distinct().withColumn("kept", kept)
    occurring = [row["kept"] for row in entries.select(kept.alias("kept")).distinct().collect()]
    sets = F.explode(F.array(*map(F.lit, occurring or [0])))
    seen = known.repartition(tasks, "start").withColumn("kept", sets).withColumns({c: F.when(F.col("kept").bitwiseAND(bit) > 0, F.col(c)) for c, bit in bits.items()})
    seen = seen.groupBy("kept", "words", "start", *PLACE).agg(F.count(F.lit(1)).alias("same"), F.min("id").alias("id"))
    a = asked.withColumn("key", _keys(F.col("kept"), known=False)).alias("a")
    b = seen.withColumn("key", _keys(F.col("kept"), known=True)).alias("b")
    agreed = F.struct((F.col("a.words") == F.col("b.words")).alias("name"), *((F.col(f"a.{c}") == F.col(f"b.{c}")).alias(c) for c in PLACE))
    met = (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
    pairs = a.join(b, met).select("a.start", "a.entry", "b.id", "b.words", "b.same", agreed.alias("pair"))
    return pairs.distinct().drop("start", "words")


def _chance(known: DataFrame) -> dict[str, float]:
    """How often two facilities agree in a field by chance, at least once in all pairs."""
    def share(c: str) -> float:
        n = known.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).cast("double").alias("n"))
        total, squares = n.agg(F.coalesce(F.sum("n"), F.lit(1.0)), F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(1.0))).first()
        return min(0.99, squares / total ** 2)
    return {"name": share("words"), **{c: share(c) for c in PLACE}}


def learn(candidates: DataFrame, weights: Weights, entries: int, most_turns: int = 30) -> Weights:
    """Improve the weights until they stay the same to a thousandth.

    Entries whose candidates agree in the same fields equally often are one row with a count.
    """
    counted = candidates.repartition("entry").groupBy("entry", "pair").agg(F.sum("same").alias("same"))
    profiles = counted.groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("pair", "same"))).alias("pairs"))
    profiles = materialize(profiles.groupBy("pairs").agg(F.count(F.lit(1)).alias("n")), "linkage-profiles")
    for _ in range(most_turns):
        odds = F.transform("pairs", lambda p: p["same"] * weights.odds(p["pair"]))
        total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b) + weights.unpartnered_odds
        split = profiles.withColumn("odds", odds).select("n", total.alias("total"), F.explode(F.arrays_zip("pairs", "odds")).alias("p"))
        part = F.col("n") * F.col("p.odds") / F.col("total")
        of = lambda f, test: F.coalesce(F.sum(F.when(test(F.col(f"p.pairs.pair.{f}")), part)), F.lit(0.0))
        sums = split.agg(F.coalesce(F.sum(part), F.lit(0.0)).alias("all"), *(of(f, lambda c: c).alias(f) for f in FIELDS),
                         *(of(f, Column.isNotNull).alias(f"any_{f}") for f in FIELDS)).first()
        # One made-up agreement and one disagreement keep every share away from 0 and 1.
        agree = {f: (sums[f] + 1) / (sums[f"any_{f}"] + 2) for f in FIELDS}
        better = Weights(agree, weights.chance, (sums["all"] + 1) / (entries + 2), weights.facilities)
        settled = abs(better.partnered - weights.partnered) < 1e-3 and all(abs(agree[f] - weights.agree[f]) < 1e-3 for f in FIELDS)
        weights = better
        if settled:
            break
    return weights


def link(entries: DataFrame, known: DataFrame, least: float = 0.5) -> tuple[DataFrame, Weights]:
    """(id, linked_id, probability) for each of entries (id, name, street, town, postal), and the learned weights.

    ``known`` has the same columns.  linked_id is the most probable facility, ties by smallest id, and null
    where its probability is below ``least``; entries without any candidate have probability 0.
    """
    entries = _comparable(entries).withColumn("entry", F.unhex(F.md5(F.to_json(F.struct("words", *PLACE)).cast("binary"))))
    entries, known = materialize(entries, "linkage-entries"), materialize(_comparable(known), "linkage-known")
    with as_dealt(entries.sparkSession):
        candidates = materialize(_candidates(entries, known), "linkage-candidates")
    start = Weights(dict.fromkeys(FIELDS, 0.9), _chance(known), 0.9, max(known.count(), 1))
    weights = learn(candidates, start, entries.select("entry").distinct().count())
    scored = candidates.withColumn("odds", weights.odds(F.col("pair")))
    best = scored.groupBy("entry").agg(F.sum(F.col("same") * F.col("odds")).alias("total"), F.min(F.struct((-F.col("odds")).alias("o"), "id")).alias("best"))
    probability = -F.col("best.o") / (F.col("total") + weights.unpartnered_odds)
    best = best.select("entry", F.col("best.id").alias("found"), probability.alias("p"))
    links = entries.select("id", "entry").join(best, "entry", "left").select(
        "id", F.when(F.col("p") >= least, F.col("found")).alias("linked_id"), F.coalesce("p", F.lit(0.0)).alias("probability"))
    return materialize(links, "linkage-links"), weights


def assess(links: DataFrame) -> tuple[float, float]:
    """Precision and recall of links (id, linked_id) whose id is the true one."""
    right, linked, total = links.agg(F.count_if(F.col("id") == F.col("linked_id")), F.count("linked_id"), F.count(F.lit(1))).first()
    return right / max(linked, 1), right / max(total, 1)
