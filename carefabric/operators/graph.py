"""Graph operators: ancestor closure and connected components.

Both iterate joins until nothing changes.  Each round is written as a table under
the session's shared checkpoint folder, which cuts the lineage (plans stay
small) and lets a lost executor's work be read back instead of recomputed.
No operator emits all pairs within a group: components propagate a minimum
label through a bipartite (node, shared value) graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.functions.text import present
from carefabric.session import checkpoint_root, materialize, spread

def ancestors(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """(ght_code, id, ancestor_id, distance) by following id -> parent_id edges.

    ``edges`` holds ght_code, id, parent_id; rows without a parent are roots.
    Round d stores the pairs first reached at distance d; a pair already found
    at a shorter distance is dropped, so the shortest distance is kept when
    several paths exist.  The loop ends when a round finds no new pair, which
    happens after at most the longest path's length, cycles included.
    """
    checkpoint_root(spark)
    links = materialize(edges.filter(F.col("parent_id").isNotNull())
                        .select("ght_code", "id", F.col("parent_id").alias("ancestor_id")).distinct(),
                        "ancestor-links")
    rounds = [links.withColumn("distance", F.lit(1))]
    frontier = links
    distance = 1
    while True:
        found = reduce(DataFrame.unionByName, rounds)
        step = (frontier.alias("f").join(links.alias("l"), (F.col("f.ght_code") == F.col("l.ght_code"))
                                         & (F.col("f.ancestor_id") == F.col("l.id")))
                .select(F.col("f.ght_code").alias("ght_code"), F.col("f.id").alias("id"),
                        F.col("l.ancestor_id").alias("ancestor_id")).distinct())
        new = step.join(found.select("ght_code", "id", "ancestor_id"), ["ght_code", "id", "ancestor_id"], "left_anti")
        distance += 1
        new = materialize(new, "ancestor-round")
        if new.isEmpty():
            return found.select("ght_code", "id", "ancestor_id", F.col("distance").cast("int"))
        rounds.append(new.withColumn("distance", F.lit(distance)))
        frontier = new


def connected_components(memberships: DataFrame, spark: SparkSession) -> DataFrame:
    """Components of nodes linked by a shared value.

    ``memberships`` holds (node, value) pairs.  Every node gets the smallest
    node of its component as label.  Each round takes the minimum label over
    each value's nodes and over each node's values, then lets every node jump
    to its label's label, which halves label chains; rounds repeat until no
    label changes, so long chains need only logarithmically many rounds.
    Labels only decrease, so the loop ends.  Returns (node, label).
    """
    checkpoint_root(spark)
    pairs = materialize(memberships.select("node", "value").distinct(), "component-pairs")
    labels = materialize(pairs.select("node").distinct().withColumn("label", F.col("node")), "component-labels")
    while True:
        value_min = pairs.join(spread(labels), "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        proposed = pairs.join(spread(value_min), "value").groupBy("node").agg(F.min("vlabel").alias("plabel"))
        stepped = (labels.join(spread(proposed), "node", "left")
                   .select("node", F.least("label", F.coalesce("plabel", "label")).alias("label")))
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(spread(hop), "label", "left").select("node", F.least("label", F.coalesce("hop", "label")).alias("label"))
        updated = materialize(
            jumped.join(spread(labels.select("node", F.col("label").alias("old"))), "node")
            .select("node", "label", (F.col("label") < F.col("old")).alias("changed")), "component-round")
        labels = updated.select("node", "label")
        if updated.filter("changed").isEmpty():
            return labels


def siret_clusters(facilities: DataFrame, spark: SparkSession) -> DataFrame:
    """Facility numbers linked, directly or through others, by a shared present SIRET."""
    members = (facilities.filter(present("siret"))
               .select(F.col("nofinesset").alias("node"), F.col("siret").alias("value")))
    labels = connected_components(members, spark)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
            .select(F.col("node").alias("nofinesset"), F.col("label").alias("cluster_id"), "cluster_size"))
