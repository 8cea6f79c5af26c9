"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Long paths shrink
geometrically. Each step aggregates minimums and joins them back, never collecting a component.

Each edge is a (`node`, `parent`) row in which the parent is the smaller value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, grandparents_df, "parent", "left")
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    is_min_parent = col("parent") == col("smallest")
    child = when(is_min_parent, col("node")).otherwise(col("parent"))
    joined_df = lookup_join(edges_df, _get_min_parents(edges_df), "node")
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether each node has at most one parent and every parent is a root."""
    children_df = edges_df.select("node", lit(True).alias("is_child"))
    roles_df = children_df.union(edges_df.select("parent", lit(False)))
    in_conflict = bool_or("is_child") & (count("*") > 1)
    conflicts_df = (
        roles_df.groupBy("node")
        .agg(in_conflict.alias("in_conflict"))
        .filter("in_conflict")
    )
    return conflicts_df.isEmpty()


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`.

    The input is an undirected edge list with two non-null columns. The smallest node of each
    component has no output row.
    """
    endpoints = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges_df = materialize(edges_df.filter(col("node") != col("parent")).distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df
