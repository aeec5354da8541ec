"""Campuses against a plain comparison of all points."""

import math
import os
import random

import pytest

from carefabric.operators.campuses import campuses
from carefabric.plans.matching import facility_campuses
from tests.oracle import duck


def plain_campuses(points, radius=150.0, least=4):
    points = {i: p for i, *p in points if all(c is not None and math.isfinite(c) for c in p)}
    far = lambda a, b: round(math.dist(points[a], points[b]), 2)
    near = {a: [b for b in points if far(a, b) <= radius] for a in points}
    cores = {a for a in points if len(near[a]) >= least}
    campus = {}
    for start in sorted(cores):
        waiting = [start] if start not in campus else []
        while waiting:
            if (a := waiting.pop()) not in campus:
                campus[a] = start
                waiting += [b for b in near[a] if b in cores]
    for a in points.keys() - cores:
        if reached := [(far(a, b), b) for b in near[a] if b in cores]:
            campus[a] = campus[min(reached)[1]]
    sizes = [*campus.values()]
    return sorted((a, c, sizes.count(c), a in cores) for a, c in campus.items())


def found(points, spark, **limits):
    return sorted(map(tuple, campuses(spark.createDataFrame(points, "id string, x double, y double"), **limits).collect()))


def test_the_region_matches_a_plain_comparison(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = duck(folder).sql("""SELECT nofinesset, coordxet, coordyet FROM urban_geo QUALIFY row_number() OVER (PARTITION BY nofinesset ORDER BY line_no) = 1
                                AND contains(sourcecoordet, 'LAMBERT_93')""").fetchall()
    expected = plain_campuses(first)
    assert expected and sorted(map(tuple, facility_campuses(spark, folder).collect())) == expected


@pytest.mark.parametrize("spread", [400, 1500])
def test_clouds_bridges_and_shared_positions(spark, spread):
    draw = random.Random(spread)
    points = [(f"p{i:03}", draw.uniform(-spread, spread), draw.uniform(-spread, spread)) for i in range(150)]
    points += [(f"q{i:03}", 5000.0, -300.0) for i in range(30)] + [("r1", 5150.0, -300.0), ("r2", 5150.01, -300.0), ("r3", None, 1.0), ("r4", float("nan"), 1.0), ("r5", 1.0, float("-inf"))]
    assert found(points, spark) == plain_campuses(points)


def test_full_cells_that_almost_touch(spark):
    # Two columns of points face each other; only one pair in the middle may be near enough.
    for bridge in (150.0, 150.02):
        points = [(f"a{i:02}", 100.0 - abs(i - 20) / 10, 2.0 * i) for i in range(41)] + [(f"b{i:02}", 100.0 + bridge + abs(i - 20) / 10, 2.0 * i) for i in range(41)]
        expected = plain_campuses(points)
        assert found(points, spark) == expected and len({r[1] for r in expected}) == (1 if bridge == 150.0 else 2)


def test_no_points(spark):
    assert found([], spark) == []


def test_no_table_is_sent_whole(spark):
    # A few kilobytes of files, which Spark would send to every executor.
    points = spark.range(2000).selectExpr("cast(id as string) as id", "cast(id % 50 * 40 as double) as x", "cast(id div 50 * 40 as double) as y")
    found = campuses(points)
    assert found.count() == 2000
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
