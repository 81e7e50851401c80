"""Connected components and k-core of the bipartite user-item rating graph."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.entities import SIDES
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_in_parallel
from halfstar.sources.storage import (
    checkpoint_iteration,
    materialize,
    materialize_with_metrics,
)

# Pruning usually converges within this many iterations. Taking longer indicates a long chain.
_STEPS_BETWEEN_SHORTCUTS = 6


@dataclass(frozen=True)
class DenseCore:
    """The users and items of a k-core, each with its degree within the core."""

    users: Lookup
    items: Lookup

    def restrict(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings whose user and item are both in the core."""
        return attach(ratings, self.users, self.items, how="left_semi")


def component_stats(ratings: DataFrame) -> DataFrame:
    """Summarize each connected component of valid ratings, identified by its lowest ``user_id``."""
    users = ratings.groupBy("user_id").agg(
        F.min("item_id").alias("anchor"),
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
    )
    users, items = _label_components(ratings, users)
    return (
        users.unionByName(items, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min("user_id").alias("component"),
            F.count("user_id").alias("n_users"),
            F.count("item_id").alias("n_items"),
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
        .drop("label")
    )


def dense_core(ratings: DataFrame, min_partners: int = 5) -> DenseCore:
    """Compute the k-core: the largest subgraph in which every degree is at least ``min_partners``.

    Nodes below that degree are pruned iteratively until none remain.
    """
    spark = ratings.sparkSession
    pairs = materialize(ratings.select("user_id", "item_id").distinct())
    for iteration in count(1):
        degree_jobs = (partial(_degrees, pairs, side, min_partners) for side in SIDES)
        degrees, to_prune = zip(*run_in_parallel(spark, *degree_jobs), strict=True)
        if not any(nodes.n_rows for nodes in to_prune):
            return DenseCore(*degrees)
        if iteration % _STEPS_BETWEEN_SHORTCUTS == 0:
            to_prune += _find_prunable_chains(attach(pairs, *degrees), min_partners)
        pairs = checkpoint_iteration(
            materialize(attach(pairs, *to_prune, how="left_anti")), iteration
        )


def _degrees(pairs: DataFrame, side: str, min_partners: int) -> tuple[Lookup, Lookup]:
    """Return the degree of each node on one side, and the nodes with degree below ``min_partners``."""
    key, degree_col = f"{side}_id", f"{side}_degree"
    is_low_degree = F.col(degree_col) < min_partners
    degrees, node_counts = materialize_with_metrics(
        pairs.groupBy(key).agg(F.count("*").alias(degree_col)),
        all=F.count("*"),
        short=F.count_if(is_low_degree),
    )
    low_degree_nodes = Lookup(
        degrees.filter(is_low_degree), (key,), node_counts["short"]
    )
    return Lookup(degrees, (key,), node_counts["all"]), low_degree_nodes


def _find_prunable_chains(
    pair_degrees: DataFrame, min_partners: int
) -> tuple[Lookup, ...]:
    """Find chains of users and items that iterative pruning would remove one node at a time.

    A node at the minimum degree is pruned as soon as any neighbour is. A connected component of
    such nodes can therefore be pruned at once if any member is already below the minimum.
    """
    marginal_pairs = materialize(
        pair_degrees.filter(F.greatest("user_degree", "item_degree") <= min_partners)
    )
    is_low_degree = F.least("user_degree", "item_degree") < min_partners
    users = marginal_pairs.groupBy("user_id").agg(
        F.min("item_id").alias("anchor"), F.bool_or(is_low_degree).alias("falls")
    )
    users, items = _label_components(marginal_pairs, users)
    prunable_labels = Lookup.materialize(
        users.filter("falls").select("label").distinct(), "label"
    )
    return tuple(
        Lookup.materialize(
            attach(nodes, prunable_labels, how="left_semi").select(key), key
        )
        for nodes, key in ((users, "user_id"), (items, "item_id"))
    )


def _label_components(
    pairs: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a connected-component ``label`` to ``users`` and to the items in ``pairs``.

    ``users`` has one row per user with an ``anchor``, any item they rated. Connecting each anchor to
    the user's other items reduces the graph to items only, without generating every item pair.
    """
    anchors = Lookup.materialize(users, "user_id")
    edges = attach(pairs, anchors.select("anchor"), how="inner")
    labels = connected_components(edges.selectExpr("anchor AS a", "item_id AS b"))
    items = labels.renamed(node="item_id").frame
    return attach(anchors.frame, labels.renamed(node="anchor")), items


def connected_components(edges: DataFrame) -> Lookup:
    """Compute ``(node, label)`` components from ``(a, b)`` edges using randomized contraction.

    Each iteration merges every node into its neighbour with the lowest hash. This shrinks any graph
    by a constant factor, so even a long chain takes a logarithmic number of iterations (Bögeholz,
    Brand and Todor, 2020).
    """
    contractions: list[Lookup] = []
    while True:
        iteration = F.lit(len(contractions))
        a, b = F.col("a"), F.col("b")
        min_hash_node = F.when(
            F.xxhash64(iteration, a) <= F.xxhash64(iteration, b), a
        ).otherwise(b)
        leaders = Lookup.materialize(
            edges.select(
                F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("leader")
            )
            .groupBy("node")
            .agg(F.min_by("leader", F.xxhash64(iteration, "leader")).alias("leader")),
            "node",
        )
        contractions.append(leaders)
        relabelled = attach(
            edges,
            *(
                leaders.renamed(node=endpoint, leader=f"new_{endpoint}")
                for endpoint in "ab"
            ),
        )
        remaining_edges = Lookup.materialize(
            relabelled.filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if remaining_edges.n_rows == 0:
            break
        edges = checkpoint_iteration(remaining_edges.frame, len(contractions))

    labels = contractions.pop().renamed(leader="label")
    for leaders in reversed(contractions):
        propagated = attach(leaders.frame, labels.renamed(node="leader"))
        resolved_label = F.coalesce("label", "leader").alias("label")
        labels = Lookup.materialize(propagated.select("node", resolved_label), "node")
    return labels
