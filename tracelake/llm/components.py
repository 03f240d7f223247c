"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tracelake.plans.joins import skew_aware_join
from tracelake.session import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for the endpoints of the edges (`a`, `b`). A component's id is one of its nodes.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours. The hash is
    reseeded each time, so even a long chain shrinks by a constant factor per iteration. Every iteration is
    materialized to shared storage.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(_deduplicate_edges(edges)))
        mappings = []
        while not edges.isEmpty():
            mapping = stack.enter_context(
                materialized(_select_representatives(edges, seed=len(mappings)))
            )
            edges = stack.enter_context(
                materialized(
                    _deduplicate_edges(
                        _relabel_nodes(
                            _relabel_nodes(edges, "a", mapping), "b", mapping
                        )
                    )
                )
            )
            mappings.append(mapping)
        labels = mappings.pop() if mappings else _select_representatives(edges, seed=0)
        for mapping in reversed(mappings):
            labels = _relabel_nodes(mapping, "component", labels)
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel_nodes(pairs: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    other_cols = [name for name in pairs.columns if name != node_col]
    labelled = skew_aware_join(
        pairs, labels.toDF(node_col, "label"), [node_col], other_cols
    )
    return labelled.withColumn(node_col, coalesce("label", node_col)).select(
        *pairs.columns
    )
