"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes on average, so even a long chain converges
in a logarithmic number of iterations, and fully contracted components drop out (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wardhouse.operators.joins import skew_join
from wardhouse.sources.scratch import materialize


def connected_components(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    threshold: int = 0,
) -> DataFrame:
    """Find the connected components of undirected edges (a, b) with no self-loops or nulls.

    Returns (node, component), where `component` is a representative node. Most iterations are spent
    on the last few edges, so an optional `finalize` callback can label the remaining graph once it
    has at most `threshold` edges.
    """
    edges = materialize(edges.select("a", "b"))
    merge_history = []
    while not merge_history or edges.count() > (threshold if finalize else 0):
        merges = materialize(_choose_merge_targets(edges, seed=len(merge_history)))
        edges = materialize(_contract_edges(edges, merges))
        merge_history.append(merges)
    if finalize:
        merge_history.append(materialize(finalize(edges)))

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = skew_join(
            merges, labels.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(col, lit(seed)), F.col(col).alias("node")) for col in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = edges
    for col in "ab":
        relabelled = skew_join(
            relabelled, merges.toDF(col, f"new_{col}"), col, keys_from=edges
        )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
