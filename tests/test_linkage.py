"""Record linkage on invented facilities whose true partners are known."""

import random

from pyspark.sql import functions as F

from carefabric.operators import linkage
from carefabric.session import as_dealt

COLUMNS = "id string, name string, street string, town string, postal string"


def invented(n):
    draw = random.Random(5)
    word = lambda k: "".join(draw.choice(["ba", "ri", "mon", "tel", "sau", "vé", "lan", "cor"]) for _ in range(k))
    kinds = ["CLINIQUE", "PHARMACIE", "MAISON DE SANTÉ", "LABORATOIRE"]
    towns = [(word(3).upper(), f"{draw.randrange(10000, 99999)}") for _ in range(n // 8)]
    return [(f"{i:05}", f"{draw.choice(kinds)} {word(2)}", f"{draw.randrange(1, 90)} rue {word(3)}", *draw.choice(towns)) for i in range(n)]


def test_damaged_entries_find_their_facility(spark):
    known = invented(800)
    damage = [lambda i, n, s, t, p: (i, n.replace("NI", "N").replace("AR", "A").lower(), s, t, p), lambda i, n, s, t, p: (i, n, None, t, p),
              lambda i, n, s, t, p: (i, " ".join(n.split()[::-1]), s, t.replace("É", "e"), None), lambda i, n, s, t, p: (i, n, s, "elsewhere", p)]
    entries = [damage[k % 4](*row) for k, row in enumerate(known[:600])]
    # Made-up entries that the registry doesn't know.
    entries += [(f"new{i}", n, f"{s} bis", t[::-1], "00000") for i, n, s, t, _ in known[600:700]]
    links, weights = linkage.link(spark.createDataFrame(entries, COLUMNS), spark.createDataFrame(known, COLUMNS))
    precision, recall = linkage.assess(links)
    assert links.count() == 700 and precision >= 0.98 and recall >= 0.95 * 600 / 700
    assert 0.8 < weights.partnered < 0.9 and 0.6 < weights.agree["town"] < 0.85 and weights.agree["street"] > 0.95
    assert all(weights.chance[f] < 0.05 for f in linkage.PLACE)


def test_alike_facilities_and_missing_fields(spark):
    places = invented(60)
    known = places + [("a1", "CMP Nord", "1 rue A", "Lieu", "12345"), ("a2", "CMP Nord", "2 rue B", "Lieu", "12345"),
                      ("a3", "CMP Nord", "3 rue C", "Lieu", "12345"), ("n1", None, None, None, None), ("n2", "SEUL ICI", None, None, None)]
    entries = [("which", "cmp nord", None, "LIEU", "12345"), ("a2", "nord cmp", "2, rue b", None, None), ("gone", "INCONNU", "9 rue Z", "Autre", "1"),
               ("n2", "Seul, ici", "", " ", None), ("n1", "", None, None, None), *places, places[0]]
    links, _ = linkage.link(spark.createDataFrame(entries, COLUMNS), spark.createDataFrame(known, COLUMNS))
    rows = links.collect()
    found = {r["id"]: (r["linked_id"], r["probability"]) for r in rows}
    assert len(rows) == len(entries)
    assert found["which"][0] is None and 0.3 < found["which"][1] < 0.34  # one of three alike
    assert found["a2"][0] == "a2" and found["n2"][0] == "n2" and found["gone"] == (None, 0.0)
    assert all(r["linked_id"] == r["id"] for r in rows if r["id"].isdigit())


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], COLUMNS), spark.createDataFrame(invented(9), COLUMNS)
    assert linkage.link(none, some)[0].count() == 0
    assert {tuple(r)[1:] for r in linkage.link(some, none)[0].collect()} == {(None, 0.0)}


def test_each_row_is_shuffled_once_to_find_candidates(spark):
    rows = linkage._comparable(spark.createDataFrame(invented(9), COLUMNS))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with as_dealt(spark):
            plan = linkage._candidates(rows.withColumn("entry", F.col("id")), rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(") == 2
