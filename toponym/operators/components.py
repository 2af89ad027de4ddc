"""Connected components of a graph of any diameter, by contraction.

Every cluster points at its smallest neighbouring cluster.  Two clusters that
point at each other are led by the smaller one; all others follow their
pointers to such a root.  The clusters of one root are merged, links inside
them and repeated links are dropped, and the merged graph is contracted again
until no link is left.  A cluster that still has links is merged with at least
one other in each round, so their number at least halves, whatever the shape
of the graph; there is no limit on the rounds.

Joins are on cluster labels.  A giant cluster's rows are then many on one side
and one row on the other, which adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.session import materialise


def _roots(links: DataFrame) -> DataFrame:
    """Per cluster with links (``a``): the root it leads to."""
    points = links.groupBy("a").agg(F.min("b").alias("root"))
    back = points.select(F.col("a").alias("root"), F.col("root").alias("back"))
    leads = (F.col("back") == F.col("a")) & (F.col("a") < F.col("root"))
    roots = materialise(points.join(back, "root").select("a", F.when(leads, F.col("a")).otherwise(F.col("root")).alias("root")))
    while True:
        onward = roots.select(F.col("a").alias("root"), F.col("root").alias("next"))
        followed = materialise(roots.join(onward, "root").select("a", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        roots = followed.select("a", "root")
        if not followed.where("moved").limit(1).count():
            return roots


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node that has a link to another node: ``node`` and ``component``, its component's smallest node.

    Links have no direction; repeated links, links of a node to itself and
    links with a null end are harmless.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    live = materialise(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    merged: list[DataFrame] = []
    while live.limit(1).count():
        roots = _roots(live)
        merged.append(roots)
        half = live.join(roots, "a").select(F.col("root").alias("x"), F.col("b").alias("a"))
        live = materialise(half.join(roots, "a").select(F.col("x").alias("a"), F.col("root").alias("b")).where("a != b").distinct())
    if not merged:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = reduce(
        lambda done, roots: done.join(roots.select(F.col("a").alias("root"), F.col("root").alias("next")), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        ),
        merged[1:],
        merged[0].select(F.col("a").alias("node"), "root"),
    )
    nodes = materialise(nodes)
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "root").select("node", "component")
