"""Iterative graph algorithms over books and users. Each iteration is checkpointed to truncate the lineage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS
from ratingloom.operators.editions import map_canonical_ids
from ratingloom.operators.joins import lookup_join, semi_join
from ratingloom.runtime import IterationCheckpointer, materialize

_PASSES_BETWEEN_CHAINS = 10


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. ``edge_list`` has two id columns.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically and never collect a node's adjacency list.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    checkpointer = IterationCheckpointer("stars")
    while True:
        edges = checkpointer.store(_small_star(_large_star(edges)))
        endpoints = edges.selectExpr(
            "stack(2, node, 1, root, 0) AS (id, is_leaf)"
        ).groupBy("id")
        if (
            endpoints.agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS is_open"))
            .filter("is_open")
            .isEmpty()
        ):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_roots, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked = (
        lookup_join(edges, min_roots, "node")
        .filter("root <> smallest")
        .select("root", "smallest")
    )
    return min_roots.union(relinked).toDF("node", "root").distinct()


def edition_clusters(listings: DataFrame) -> DataFrame:
    """Transitively merge edition groups that share an id, and flag differences from the one-hop canonical mapping."""
    listings = materialize(
        listings.select("row_ord", "book_id", "group_id"), "listings"
    )
    roots = connected_components(listings.select("book_id", "group_id")).toDF(
        "book_id", "root"
    )
    books = map_canonical_ids(listings).join(roots, "book_id", "left")
    books = books.withColumn("cluster_id", F.coalesce("root", "book_id"))
    cluster_sizes = roots.groupBy("root").count().toDF("cluster_id", "others")
    return lookup_join(books, cluster_sizes, "cluster_id").selectExpr(
        "book_id",
        "cluster_id",
        "coalesce(others, 0) + 1 AS cluster_size",
        "cluster_id <> canonical_id AS differs_from_canonical",
    )


def _count_degrees(pairs: DataFrame, entity: str) -> DataFrame:
    return pairs.groupBy(f"{entity}_id").agg(F.count("*").alias(f"{entity}_degree"))


def _with_degrees(pairs: DataFrame) -> DataFrame:
    with_users = lookup_join(pairs, _count_degrees(pairs, "user"), "user_id")
    return lookup_join(with_users, _count_degrees(pairs, "book"), "book_id").select(
        *PAIR_KEYS, "user_degree", "book_degree"
    )


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the largest set of distinct pairs in which every user and book has at least ``min_degree`` pairs.

    Each iteration prunes low-degree users, then low-degree books. Typical data converges in a
    few iterations. If it does not, entire chains are periodically pruned in one step.
    """
    core_checkpointer = IterationCheckpointer("core")
    id_checkpointer = IterationCheckpointer("weak", keep=2)
    pairs = core_checkpointer.store(ratings.select(*PAIR_KEYS).distinct())
    pair_count = pairs.count()
    for iteration in itertools.count(1):
        if iteration % _PASSES_BETWEEN_CHAINS == 0:
            pairs = core_checkpointer.store(_prune_low_degree_chains(pairs, min_degree))
        for entity in ("user", "book"):
            low_degree_ids = _count_degrees(pairs, entity).filter(
                F.col(f"{entity}_degree") < min_degree
            )
            # Checkpointed ids have a known size, so later iterations can broadcast them and avoid shuffling the pairs.
            pairs = lookup_join(
                pairs,
                id_checkpointer.store(low_degree_ids),
                f"{entity}_id",
                "left_anti",
            )
        pairs = core_checkpointer.store(pairs)
        pair_count, previous_count = pairs.count(), pair_count
        if pair_count == previous_count:
            return _with_degrees(pairs)


def _prune_low_degree_chains(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Among nodes of degree at most ``min_degree``, drop the edges of each component that has a node below it.

    Removing a neighbour puts such a node below the threshold, so one removal cascades through the whole component.
    """
    candidates = _with_degrees(pairs).filter(
        F.greatest("user_degree", "book_degree") <= min_degree
    )
    node_columns = {
        "user": F.expr("concat('u', user_id)"),
        "book": F.expr("concat('b', book_id)"),
    }
    edges = materialize(candidates.withColumns(node_columns), "tight-pairs")
    # Book nodes sort first, so a user is never the root of its component.
    components = edges.join(
        connected_components(edges.select(*node_columns)).toDF("user", "root"), "user"
    )
    to_prune = semi_join(
        components,
        components.filter(F.least("user_degree", "book_degree") < min_degree),
        "root",
    )
    return pairs.join(to_prune, list(PAIR_KEYS), "left_anti")
