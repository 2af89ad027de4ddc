"""Clusters of typed spellings linked by single edits (connected components).

Nodes are input keys; two keys of one country are linked when their names are
one edit apart.  A cluster is labelled with its smallest name by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.operators.components import connected_components
from toponym.operators.one_edit import one_edit_pairs
from toponym.session import materialise


def cluster_names(nodes: DataFrame) -> DataFrame:
    """Per node (distinct ``blk`` and ``name``): ``cluster``, the smallest name of its component."""
    pairs = one_edit_pairs(nodes.withColumnRenamed("name", "a"), nodes.withColumnRenamed("name", "b")).where("a < b")
    node = lambda name: F.struct(F.col("blk"), F.col(name).alias("name"))
    parts = connected_components(pairs.select(node("a").alias("a"), node("b").alias("b")))
    parts = parts.select("node.blk", "node.name", F.col("component.name").alias("cluster"))
    return nodes.join(parts, ["blk", "name"], "left").select("blk", "name", F.coalesce("cluster", "name").alias("cluster"))


def spelling_clusters(keys: DataFrame) -> DataFrame:
    """Per input key with a country and a non-empty name: its cluster label and size."""
    nodes = keys.where("Input_CountryCode is not null and normalized_city != ''")
    nodes = materialise(nodes.select(F.col("Input_CountryCode").alias("blk"), F.col("normalized_city").alias("name")))
    labels = materialise(cluster_names(nodes))
    sizes = labels.groupBy("blk", "cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["blk", "cluster"]).select(
        F.col("blk").alias("Input_CountryCode"), F.col("name").alias("normalized_city"), "cluster", "size"
    )
