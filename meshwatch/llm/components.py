"""Connected components by iterative graph contraction, using only joins and aggregations."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from meshwatch.llm.frames import Store


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each edge endpoint. A component takes one member's id.

    In each round, every node merges into the highest-degree node among itself and its neighbours,
    with ties broken by hash. A star collapses in one round and a chain shrinks by a constant factor.
    Both sides of every join are plain shuffles, so AQE can split partitions skewed by high-degree nodes.
    """
    if pairs_df.isEmpty():
        return pairs_df.toDF("doc_id", "component")
    edges_df = pairs_df.toDF("node", "other")
    mappings = []
    for round_no in itertools.count():
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        tiebreaker = xxhash64("other", lit(round_no)).alias("lot")
        rank = struct(count("*").alias("degree"), tiebreaker, "other").alias("claim")
        ranks_df = store(symmetric_df.groupBy("other").agg(rank))
        candidates_df = (
            symmetric_df.join(ranks_df, "other")
            .select(col("node").alias("doc_id"), "claim")
            .union(ranks_df)
        )
        mapping_df = store(
            candidates_df.groupBy("doc_id").agg(
                F.max("claim")["other"].alias("component")
            )
        )
        mappings.append(mapping_df)
        contracted_df = map_to_components(
            map_to_components(edges_df, "node", mapping_df), "other", mapping_df
        ).where("node != other")
        sorted_endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        edges_df = store(contracted_df.select(*sorted_endpoints).distinct())
        if edges_df.isEmpty():
            return reduce(
                lambda acc, df: map_to_components(df, "component", acc),
                reversed(mappings),
            )


def map_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    lookup_df = components_df.select(
        col("doc_id").alias(column), col("component").alias("_name")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_name", column)).select(*df.columns)
