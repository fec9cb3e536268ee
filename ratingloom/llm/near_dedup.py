"""Near-duplicate detection using LSH on SetSketch registers, a joint likelihood estimate and exact verification.

1. Sketch each text once and deduplicate documents with identical shingle sets.
2. Bucket documents by register band. Buckets with the same minimum document id form a candidate pool, so
   each text is shuffled once per pool rather than once per band.
3. Compare each pool in bounded-size tiles, which emit spanning edges for each component rather than all pairs.
4. Hash-partition pools that exceed one tile into blocks, using two seeds, to connect large clusters of near
   duplicates in linear time. Then use each member's unique shingle count to prune pairs such as pages that
   only share a template, also in linear time. Only pairs that are neither connected nor pruned are
   compared in further tiles.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.components import find_component_roots
from ratingloom.llm.frames import (
    validate_and_configure,
    nest_columns,
    disable_broadcast,
    unnest_columns,
    sanitize_text,
)
from ratingloom.llm.shingles import (
    LINK_SCHEMA,
    OWNER_SCHEMA,
    SIGNATURE_SCHEMA,
    NearDuplicateMatcher,
    count_own_shingles,
)
from ratingloom.operators.joins import first_per_key, lookup_join
from ratingloom.runtime import repartition_without_coalescing, materialize

_SHINGLES_PER_SLOT = 1_000
_SHINGLES_PER_PARTITION = 1_000_000
_SUB_BLOCKS_PER_BLOCK = 4
_KINDS = 4


def _slot_count() -> Column:
    """Return the number of block slots a document occupies: one, or more for a long document."""
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _block(seed: int, num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(num_blocks_col))


def _find_candidates(
    texts: DataFrame, distinct_docs: DataFrame, block_places: float
) -> DataFrame:
    """Return texts that share an LSH bucket, each with a unique ``member`` id and its ``pools`` and their sizes."""
    entries = distinct_docs.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pool"), F.count("*").alias("members")
    )
    members = lookup_join(
        entries, disable_broadcast(buckets.filter("members > 1")), "bucket", "inner"
    )
    members = materialize(
        members.select("pool", "doc_id", "n_shingles").distinct(), "pools"
    )
    pool_sizes = members.groupBy("pool").agg(
        F.ceil(F.sum(_slot_count()) / block_places).alias("blocks")
    )
    pools = F.collect_set(F.struct("pool", "blocks")).alias("pools")
    size_range = F.max("n_shingles").alias("n_shingles"), F.min("n_shingles").alias(
        "least_shingles"
    )
    memberships = (
        lookup_join(members, disable_broadcast(pool_sizes), "pool")
        .groupBy("doc_id")
        .agg(pools, *size_range)
    )
    candidates = texts.join(disable_broadcast(memberships), "doc_id")
    return materialize(
        candidates.withColumn("member", F.monotonically_increasing_id()), "candidates"
    )


def _link_tiles(rows: DataFrame, matcher: NearDuplicateMatcher) -> DataFrame:
    tiles = repartition_without_coalescing(
        rows.select("tile", "side", "label", "text"), "tile"
    ).sortWithinPartitions("tile")
    return materialize(tiles.mapInArrow(matcher.link, LINK_SCHEMA), "links")


def _build_intra_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per small pool, and overlapping tiles from two independent hash partitionings per large pool."""
    members = candidates.select("doc_id", "text", F.inline("pools"))
    tile_ids = F.array(
        [F.xxhash64("pool", F.lit(seed), _block(seed, "blocks")) for seed in (0, 1)]
    )
    tile = F.explode(F.slice(tile_ids, 1, F.least("blocks", F.lit(2)).cast("int")))
    return members.select(
        tile.alias("tile"),
        F.lit(0).alias("side"),
        F.col("doc_id").alias("label"),
        "text",
    )


def _with_unique_shingle_counts(
    candidates: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Add ``own``, the number of shingles in each text that appear in no other candidate."""
    min_partitions = math.ceil(
        candidates.agg(F.sum("n_shingles")).first()[0] / _SHINGLES_PER_PARTITION
    )
    num_partitions = max(
        min_partitions, candidates.sparkSession.sparkContext.defaultParallelism
    )
    owners = candidates.select("member", "text").mapInArrow(
        partial(matcher.list_owners, num_partitions), OWNER_SCHEMA
    )
    counts = owners.groupBy("part").applyInArrow(
        count_own_shingles, "member long, own long"
    )
    totals = counts.groupBy("member").agg(F.sum("own").alias("own"))
    return candidates.join(disable_broadcast(totals), "member", "left").fillna(
        {"own": 0}
    )


def _merge_pools(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return one row per ``member`` and large ``pool``, with the member's current component ``label``.

    Each pool is rekeyed by its largest component, which merges pools that different bands produced for one cluster.
    """
    labelled = candidates.join(
        disable_broadcast(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    members = labelled.select(
        "member", F.coalesce("root", "doc_id").alias("label"), F.inline("pools")
    )
    members = materialize(members.filter("blocks > 1"), "labelled")
    component_sizes = members.groupBy("pool", "label").count()
    largest_components = component_sizes.groupBy("pool").agg(
        F.max_by("label", F.struct("count", "label")).alias("core")
    )
    return (
        lookup_join(members, disable_broadcast(largest_components), "pool")
        .selectExpr("member", "label", "core AS pool")
        .distinct()
    )


def _prune_candidates(members: DataFrame, similarity: float) -> DataFrame:
    """Keep members whose Jaccard upper bound within their pool reaches ``similarity``.

    A text's intersection with another is at most its non-unique shingles. Their union contains all of its
    shingles, plus at least the other text's unique shingles and any that cannot fit in the intersection.
    """
    pool_minima = members.groupBy("pool").agg(
        F.min("own").alias("fewest_own"), F.min("least_shingles").alias("smallest")
    )
    max_intersection = F.col("n_shingles") - F.col("own")
    min_union = F.col("n_shingles") + F.greatest(
        "fewest_own", F.col("smallest") - max_intersection
    )
    return members.join(materialize(pool_minima, "minima"), "pool").filter(
        max_intersection >= similarity * min_union - 1e-6
    )


def _build_cross_block_tiles(
    members: DataFrame, similarity: float, block_places: int
) -> DataFrame:
    """Build tiles covering every pair in a pool, except pairs whose ``kind`` bitmasks overlap.

    Two members of the pool's largest component are already connected. Two members cannot match if each has
    more unique shingles than half the symmetric difference allowed by ``similarity``.
    """
    in_largest_component = F.col("label") == F.col("pool")
    exceeds_unique_limit = (
        F.col("own") > F.col("n_shingles") * (1 - similarity) / (1 + similarity) + 1e-6
    )
    members = members.withColumn(
        "kind", in_largest_component.cast("int") + 2 * exceeds_unique_limit.cast("int")
    )
    block_counts = [
        F.ceil(
            F.sum((F.col("kind") == kind).cast("int") * _slot_count()) / block_places
        )
        for kind in range(_KINDS)
    ]
    layouts = members.groupBy("pool").agg(F.array(block_counts).alias("layout"))
    members = members.join(materialize(layouts, "layouts"), "pool").withColumn(
        "blocks", F.expr("layout[kind]")
    )

    def get_comparison_blocks(kind: int) -> Column:
        block_ids_sql = f"sequence({kind}L, {_KINDS} * layout[{kind}] - 1, {_KINDS}L)"
        return F.expr(
            f"IF(kind & {kind} = 0 AND layout[{kind}] > 0, {block_ids_sql}, array())"
        )

    other_block = F.explode(F.concat(*map(get_comparison_blocks, range(_KINDS))))
    block_pairs = members.withColumns(
        {"block": _KINDS * _block(0, "blocks") + F.col("kind"), "other": other_block}
    )
    return block_pairs.selectExpr(
        "xxhash64(pool, least(block, other), greatest(block, other)) AS tile",
        "CASE WHEN block = other THEN 0 WHEN block < other THEN 1 ELSE 2 END AS side",
        "label",
        "text",
    )


def _cluster_distinct_documents(
    texts: DataFrame,
    distinct_docs: DataFrame,
    matcher: NearDuplicateMatcher,
    block_places: int,
) -> DataFrame:
    """Return the connected component roots for near-duplicate documents with distinct shingle sets."""
    candidates = _find_candidates(
        texts, distinct_docs, block_places / _SUB_BLOCKS_PER_BLOCK
    )
    roots = find_component_roots(
        _link_tiles(_build_intra_block_tiles(candidates), matcher)
    )
    large_pool_docs = candidates.filter(F.exists("pools", lambda pool: pool.blocks > 1))
    if large_pool_docs.isEmpty():
        return roots
    members = (
        _with_unique_shingle_counts(large_pool_docs, matcher)
        .drop("pools")
        .join(disable_broadcast(_merge_pools(large_pool_docs, roots)), "member")
    )
    remaining_candidates = _prune_candidates(
        materialize(members, "crowded"), matcher.similarity
    )
    tiles = _build_cross_block_tiles(
        remaining_candidates, matcher.similarity, block_places
    )
    return find_component_roots(roots.union(_link_tiles(tiles, matcher)))


def find_near_duplicates(
    docs: DataFrame,
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
    block_places: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every match is
    verified on the full shingle sets. ``block_places`` limits the tile size without dropping candidates.

    Null or blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept and have no component. Rows that share an id count as one document, with the matches of all its texts.
    Other columns are ignored, and an empty input returns no rows.
    """
    validate_and_configure(docs, "doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    signatures = materialize(
        texts.mapInArrow(matcher.sign, SIGNATURE_SCHEMA), "signatures"
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    content_groups = valid_signatures.groupBy("content").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("copies")
    )
    exact_duplicates = lookup_join(
        valid_signatures,
        disable_broadcast(content_groups.filter("copies > 1")),
        "content",
        "inner",
    ).filter("doc_id <> root")
    signature_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
    distinct_docs = valid_signatures.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), *signature_aggs
    )

    # Texts are joined on doc_id, so all duplicates of a row would end up in the same tile.
    if not valid_signatures.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = texts.distinct()
    links = _cluster_distinct_documents(texts, distinct_docs, matcher, block_places)
    roots = find_component_roots(
        links.union(materialize(exact_duplicates.select("doc_id", "root"), "copies"))
    )
    return signatures.join(
        disable_broadcast(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, matcher: NearDuplicateMatcher = NearDuplicateMatcher()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component and all rows with a null id, with columns unchanged."""
    duplicate_ids = disable_broadcast(
        find_near_duplicates(docs, matcher).filter("NOT kept").select("doc_id")
    )
    rows = nest_columns(docs, doc_id=F.col("doc_id").cast("long"))
    deduplicated = first_per_key(
        rows.filter("doc_id IS NOT NULL").join(duplicate_ids, "doc_id", "left_anti"),
        "doc_id",
        "row.text",
    )
    return unnest_columns(deduplicated.unionByName(rows.filter("doc_id IS NULL")))
