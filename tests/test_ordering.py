"""Running sums by blocks equal a brute-force count, whatever the block size or partitioning."""

import random

from pyspark.sql import functions as F

from carefabric.operators.ordering import exclusive_running_sums, with_ordinal


def brute(rows):
    out = {}
    for key, order, w in rows:
        out[(key, order)] = (sum(1 for k, o, _ in rows if k == key and o < order),
                             sum(x for k, o, x in rows if k == key and o < order))
    return out


def test_matches_brute_force_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 11}")
        rows.append((key, i * 3 + rng.randint(0, 2), rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "key string, ord long, w long").repartition(7)
    expected = brute(rows)
    for block in (4, 64, 1 << 16):
        got = exclusive_running_sums(df, ["key"], "ord", {"n": F.lit(1), "s": F.col("w")}, block).collect()
        assert len(got) == len(rows)
        assert {(r["key"], r["ord"]): (r["n"], r["s"]) for r in got} == expected


def test_global_ordinal_is_dense(spark):
    values = list(range(0, 3000, 7))
    df = spark.createDataFrame([(v,) for v in reversed(values)], "row_no long").repartition(5)
    got = {r["row_no"]: r["row_ord"] for r in with_ordinal(df, "row_no", "row_ord", block_size=16).collect()}
    assert got == {v: i for i, v in enumerate(values)}
