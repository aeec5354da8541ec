"""Facilities that stand close together, grouped by density over grid cells.

Space is cut into square cells whose diagonal is the radius, so all points of one cell are near each
other: a cell with enough points holds cores only, and needs no comparison inside.  What remains
stays linear in the number of points:

* Points of sparse cells, fewer than `least` a cell, are compared with the cells around them.
* Two full cells are linked once any two of their points are near.  Their bounding boxes decide
  nearly all such pairs; the rest are cut into sixteen parts each and looked at again.

Points at one position are one row with a count, so a site of any size costs the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefabric.operators.graph import connected_components
from carefabric.session import materialize, spread


def _distance(dx: Column, dy: Column) -> Column:
    return F.round(F.hypot(dx, dy), 2)


def _offsets(reach: int, half: bool = False) -> Column:
    """Steps to the cells around a cell; half of them leave out itself and one of each opposite pair."""
    steps = [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)]
    return F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps if not half or (i, j) > (0, 0))))


def _boxes(places: DataFrame, side: float, prefix: str) -> DataFrame:
    """Bounding box of the places of every cell, and one of them, with all columns but the cell prefixed."""
    cell = [F.floor(F.col(c) / side).alias(f"{prefix}c{c}") for c in "xy"]
    spot = F.min(F.struct("x", "y"))
    return places.groupBy(*cell).agg(*(f(c).alias(f"{prefix}{n}{c}") for c in "xy" for n, f in (("low", F.min), ("high", F.max))),
                                     spot["x"].alias(f"{prefix}x"), spot["y"].alias(f"{prefix}y"))


def _linked_cells(full: DataFrame, side: float, reach: int, radius: float) -> DataFrame:
    """(a, b): sites of full cells of which any two places are near."""
    sites = full.select("cx", "cy", "site").distinct()
    other = sites.select(F.col("cx").alias("bcx"), F.col("cy").alias("bcy"), F.col("site").alias("b"))
    pairs = (sites.select(F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("site").alias("a"), _offsets(reach, half=True).alias("o"))
             .select("acx", "acy", "a", (F.col("acx") + F.col("o.i")).alias("bcx"), (F.col("acy") + F.col("o.j")).alias("bcy")).join(spread(other), ["bcx", "bcy"]))
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"alow{c}") - F.col(f"bhigh{c}"), F.col(f"blow{c}") - F.col(f"ahigh{c}"))
    linked = None
    while True:
        measured = (pairs.join(spread(_boxes(full, side, "a")), ["acx", "acy"]).join(spread(_boxes(full, side, "b")), ["bcx", "bcy"])
                    .select("a", "b", "acx", "acy", "bcx", "bcy", _distance(gap("x"), gap("y")).alias("gap"),
                            _distance(F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")).alias("seen"))
                    .filter(F.col("gap") <= radius))
        measured = materialize(measured, "campus-cell-pairs")
        found = measured.filter(F.col("seen") <= radius).select("a", "b").distinct()
        linked = found if linked is None else linked.unionByName(found)
        open_pairs = measured.join(spread(found), ["a", "b"], "left_anti")
        if open_pairs.isEmpty():
            return linked
        # Cells of a quarter of the side nest exactly, as dividing by a power of two loses nothing.
        side /= 4
        parts = F.explode(F.array(*(F.lit(i) for i in range(4))))
        for c in ("acx", "acy", "bcx", "bcy"):
            open_pairs = open_pairs.withColumn("part", parts).withColumn(c, F.col(c) * 4 + F.col("part"))
        pairs = open_pairs.select("a", "b", "acx", "acy", "bcx", "bcy")


def campuses(points: DataFrame, radius: float = 150.0, least: int = 4) -> DataFrame:
    """(id, campus_id, campus_size, is_core) for each of points (id, x, y) that belongs to a campus.

    A point is a core when at least ``least`` points, itself included, are within ``radius``; cores near
    each other share a campus, named by its smallest core.  Other points join the campus of their
    closest near core, ties by smallest id.  Distances are rounded to hundredths.  Points with a
    missing or infinite coordinate belong to none.  Ids are distinct, and coordinates are metres on a map.
    """
    spark = points.sparkSession
    side = radius / math.sqrt(2)
    reach = math.floor((radius + 0.005) / side) + 1
    usable = lambda c: F.abs(F.col(c)) < float("inf")  # not so for NaN, which Spark holds larger than any number
    places = (points.filter(usable("x") & usable("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
              .withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}))
    places = materialize(places, "campus-places")
    held = places.groupBy("cx", "cy").agg(F.sum("n").alias("held"))
    places = materialize(places.join(spread(held), ["cx", "cy"]), "campus-places")

    around = (places.filter(F.col("held") < least).select(F.col("x").alias("ax"), F.col("y").alias("ay"), "cx", "cy", _offsets(reach).alias("o"))
              .select("ax", "ay", (F.col("cx") + F.col("o.i")).alias("cx"), (F.col("cy") + F.col("o.j")).alias("cy")))
    near = (around.join(spread(places), ["cx", "cy"]).withColumn("distance", _distance(F.col("ax") - F.col("x"), F.col("ay") - F.col("y")))
            .filter(F.col("distance") <= radius).select("ax", "ay", "x", "y", "n", "distance"))
    near = materialize(near, "campus-near")
    lone_cores = near.groupBy("ax", "ay").agg(F.sum("n").alias("n_near")).filter(F.col("n_near") >= least).select(F.col("ax").alias("x"), F.col("ay").alias("y"))
    cores = places.filter(F.col("held") >= least).unionByName(places.join(spread(lone_cores), ["x", "y"], "left_semi"))
    sites = cores.groupBy("cx", "cy").agg(F.min("first").alias("site"))
    cores = materialize(cores.join(spread(sites), ["cx", "cy"]), "campus-cores")

    reached = near.join(spread(cores.select("x", "y", "site", "first")), ["x", "y"])
    own = cores.select(F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("site").alias("a"))
    links = reached.join(spread(own), ["ax", "ay"]).select("a", F.col("site").alias("b"))
    links = links.unionByName(_linked_cells(cores.filter(F.col("held") >= least), side, reach, radius)).distinct()
    # A site shares its own name as a value with all it is linked to.
    members = links.select(F.col("b").alias("node"), F.col("a").alias("value")).unionByName(cores.select(F.col("site").alias("node"), F.col("site").alias("value")))
    campus = connected_components(members, spark).select(F.col("node").alias("site"), F.col("label").alias("campus_id"))

    joined = (reached.join(spread(own), ["ax", "ay"], "left_anti").groupBy(F.col("ax").alias("x"), F.col("ay").alias("y"))
              .agg(F.min(F.struct("distance", "first", "site")).alias("best")).select("x", "y", "best.site", F.lit(False).alias("is_core")))
    placed = cores.select("x", "y", "site", F.lit(True).alias("is_core")).unionByName(joined).join(spread(campus), "site").join(spread(places.select("x", "y", "n")), ["x", "y"])
    placed = materialize(placed.select("x", "y", "n", "is_core", "campus_id"), "campus-members")
    sizes = placed.groupBy("campus_id").agg(F.sum("n").alias("campus_size"))
    return points.select("id", "x", "y").join(spread(placed.join(spread(sizes), "campus_id")), ["x", "y"]).select("id", "campus_id", "campus_size", "is_core")
