"""Exact Jaccard self-join on word shingles, and clustering of the matching documents.

1. Identical texts are deduplicated into one *node*, and shingle frequencies are computed over all nodes.
2. Each node gets its prefix-filter signatures (:mod:`syncline.llm.shingles`). Most get none, because
   too many of their shingles are unique.
3. Nodes are assigned to *groups* by the smallest node they share a signature with, and groups are split
   into *blocks* of bounded size. A pair of blocks (a *tile*) is compared only if their groups share a
   signature that one of them indexes. A text is thus shuffled once per tile, and candidate pairs exist only
   inside a task.
4. A multi-block group is first clustered block by block. Nodes already in the same component need no further
   comparison with each other, which keeps the cost linear for a very large cluster of near duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import PackedTexts
from syncline.llm.columns import select_id_and_text, text_or_empty
from syncline.llm.findings import join_findings
from syncline.llm.parcels import PARCEL_BYTES, ParcelTable, read_lookup_results
from syncline.llm.shingles import SimilarityConfig, SimilarityVerifier
from syncline.operators.components import connected_components
from syncline.operators.keyed import lookup
from syncline.sources.folders import Stage, scratch_space, staged

BLOCK_SHINGLES = 200_000

# Fixed weight added to each node's shingle count, to bound the number of short texts in a block.
_NODE_WEIGHT = 100
# Approximate number of members replicated to every block of a multi-block group, to connect clusters across blocks.
_N_REPRESENTATIVES = 16

_PROFILE_SCHEMA = "digest binary, doc_id long, n_copies long, n_shingles long, signatures array<long>, n_indexed long, text string"


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
    parcel_bytes: int = PARCEL_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    With ``count_links``, ``n_links`` is the number of other rows it matches. This requires comparing all
    distinct near duplicates pairwise, which clustering alone does not.
    ``block_shingles`` and ``parcel_bytes`` bound task memory and never change the result.

    A null, empty or blank text has no shingles and no links, and is its own component. The similarity
    threshold is inclusive. A very long text is not split, and needs about 40 times its size in memory.
    Repeated rows count as duplicates of each other. A null id is never the ``component_id`` of a cluster that has
    a non-null id. Other columns are ignored, and empty input returns an empty result.
    """
    clusters = _cluster_distinct_texts(
        docs, similarity, count_links, block_shingles, parcel_bytes
    )
    rows = lookup(
        select_id_and_text(docs, _text_digest()).drop("text"),
        clusters.drop("doc_id"),
        ["digest"],
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`similarity_classes`, with all its columns.

    All texts without words are kept. Rows with the same id and text are deduplicated to one.
    """
    clusters = _cluster_distinct_texts(
        docs, similarity, False, BLOCK_SHINGLES, PARCEL_BYTES
    )
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_digest()).alias(
        "key"
    )
    rows = docs.select(key, F.struct("*").alias("row"))
    key_counts = lookup(
        docs.groupBy(key).count().select("*", "key.digest"), clusters, ["digest"]
    )
    is_canonical = F.col("key") == F.struct("first.doc_id", "first.digest")
    flagged = key_counts.select(
        "key", "count", (is_canonical | (F.col("n_shingles") == 0)).alias("stays")
    )
    duplicate_keys = staged(flagged.filter("count > 1 OR NOT stays"))
    deduplicated = join_findings(rows, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_findings(rows, repeated_keys, "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _cluster_distinct_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_shingles: int,
    parcel_bytes: int,
) -> DataFrame:
    """Cluster the distinct texts and return one row for each.

    Columns are ``digest``, the smallest ``doc_id``, ``n_shingles``, ``first`` (the key of the cluster's
    canonical text) and, with ``count_links``, ``n_links``.
    """
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        F.first("text").alias("text"),
    )
    with scratch_space(docs.sparkSession) as stage:
        with scratch_space(docs.sparkSession) as parcel_stage:
            texts = (
                select_id_and_text(docs, _text_digest())
                .groupBy("digest")
                .agg(*aggregations)
            )
            profiles = _build_profiles(
                ParcelTable.pack(texts, parcel_stage, parcel_bytes), similarity
            )
            nodes = stage(profiles.withColumn("node", F.monotonically_increasing_id()))
        edges = _find_similarity_edges(
            nodes.filter(F.size("signatures") > 0),
            similarity,
            count_links,
            block_shingles,
            stage,
        )
        roots = connected_components(edges.select("node", "root"), stage)
        with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest"
        )
        clusters = lookup(
            with_roots,
            with_roots.groupBy("root").agg(F.min(sort_key).alias("first")),
            ["root"],
        )
        if count_links:
            clusters = clusters.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
            clusters = clusters.withColumn(
                "n_links", F.when(F.col("n_shingles") > 0, n_links).otherwise(0)
            )
        return staged(
            clusters.select(
                "digest", "doc_id", "n_shingles", "first", *["n_links"] * count_links
            )
        )


def _build_profiles(parcels: ParcelTable, similarity: SimilarityConfig) -> DataFrame:
    """Add ``n_shingles`` and ``signatures``, of which the first ``n_indexed`` are indexed.

    ``text`` is set to null for rows without signatures.
    """

    def extract_shingles(parcel: pa.Table) -> tuple[np.ndarray, None]:
        return (
            np.concatenate(similarity.hashed_sets(PackedTexts.of(parcel["text"]))),
            None,
        )

    def compute_signatures(
        shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple[list[int], int]:
        probing = similarity.signatures(shingles, frequencies)
        indexed = probing and similarity.signatures(shingles, frequencies, indexed=True)
        return list(dict.fromkeys(indexed + probing)), len(indexed)

    def profile_parcel(parcel: pa.Table, lookup_results: pa.Table) -> pa.Table:
        sets = similarity.hashed_sets(PackedTexts.of(parcel["text"]))
        sizes = np.array([len(shingles) for shingles in sets])
        frequencies = np.split(
            read_lookup_results(np.concatenate(sets), lookup_results, np.uint32),
            np.cumsum(sizes)[:-1],
        )
        signature_lists, n_indexed = zip(
            *map(compute_signatures, sets, frequencies), strict=True
        )
        signatures = pa.array(signature_lists, pa.list_(pa.int64()))
        text = pc.if_else(
            pc.greater(signatures.value_lengths(), 0), parcel["text"], None
        )
        passthrough = {name: parcel[name] for name in ("digest", "doc_id", "n_copies")}
        return pa.table(
            {
                **passthrough,
                "n_shingles": sizes,
                "signatures": signatures,
                "n_indexed": n_indexed,
                "text": text,
            }
        )

    return parcels.with_rows(
        parcels.frequencies(extract_shingles), profile_parcel, _PROFILE_SCHEMA
    )


def _find_similarity_edges(
    nodes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_shingles: int,
    stage: Stage,
) -> DataFrame:
    """Return edges (``node``, ``root``, ``n_links``) with the same connected components as the full similarity join."""
    compare = partial(
        _compare_tiles, nodes, similarity=similarity, count_links=count_links
    )
    postings = nodes.select(
        "node", "n_indexed", F.posexplode("signatures").alias("rank", "signature")
    )
    postings = postings.select(
        "node", "signature", (F.col("rank") < F.col("n_indexed")).alias("indexes")
    )
    leader = F.min(F.when(F.col("indexes"), F.col("node"))).alias("leader")
    signature_stats = postings.groupBy("signature").agg(
        leader, F.count("*").alias("n_holders")
    )
    shared = lookup(
        postings,
        signature_stats.filter("n_holders > 1 AND leader IS NOT NULL"),
        ["signature"],
        "inner",
    )
    postings = stage(shared.drop("n_holders"))
    weights = nodes.select("node", (F.col("n_shingles") + _NODE_WEIGHT).alias("weight"))
    groups = (
        postings.groupBy("node")
        .agg(_group_struct(F.min("leader"), False, F.bool_or("indexes")))
        .join(weights, "node")
    )
    members = stage(_assign_blocks(groups, block_shingles))
    multi_block_members = members.filter("n_blocks > 1 AND group.indexes")
    if count_links or multi_block_members.isEmpty():
        return stage(compare(_build_candidate_tiles(members, postings)))
    initial_edges = stage(compare(_build_representative_tiles(multi_block_members)))
    roots = connected_components(initial_edges.select("node", "root"), stage)
    members = stage(
        _assign_blocks(
            _regroup_large_clusters(members, roots, block_shingles), block_shingles
        )
    )
    return initial_edges.unionByName(
        stage(compare(_build_candidate_tiles(members, postings)))
    )


def _group_struct(leader: Column, connected: bool, indexes: Column) -> Column:
    """Build a group key: its leader, and whether its members are known to be connected and index a shared signature."""
    fields = (
        leader.alias("leader"),
        F.lit(connected).alias("connected"),
        indexes.alias("indexes"),
    )
    return F.struct(*fields).alias("group")


def _block_struct(group: str, number: str) -> Column:
    return F.struct(F.col(group).alias("group"), F.col(number).alias("number"))


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add each member's block ``number``, along with its group's ``n_members`` and ``n_blocks``."""
    n_blocks = F.least(F.ceil(F.sum("weight") / block_shingles), F.count("*")).alias(
        "n_blocks"
    )
    sizes = members.groupBy("group").agg(n_blocks, F.count("*").alias("n_members"))
    return lookup(members, sizes, ["group"]).withColumn(
        "number", F.pmod(F.xxhash64("node"), "n_blocks")
    )


def _regroup_large_clusters(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Move each cluster found so far that exceeds one block into its own group."""
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = with_roots.groupBy("root").agg(
        (F.sum("weight") > block_shingles).alias("is_large")
    )
    group = F.when(
        F.col("is_large"), _group_struct(F.col("root"), True, F.lit(True))
    ).otherwise(F.col("group"))
    return lookup(with_roots, clusters, ["root"]).select(
        "node", "weight", group.alias("group")
    )


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, including a few representatives from the group's other blocks."""
    is_representative = (
        F.pmod(F.xxhash64("node", "group"), "n_members") < _N_REPRESENTATIVES
    )
    block_numbers = F.when(
        is_representative, F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(F.array("number"))
    assignments = members.select(
        "node", "group", F.explode(block_numbers).alias("number")
    )
    return _assign_tile_sides(
        assignments, _block_struct("group", "number"), _block_struct("group", "number")
    )


def _build_candidate_tiles(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each node with every block of the groups it shares a signature with, if either side indexes it."""
    targets = postings.join(members, "node").groupBy(
        "signature", F.col("group").alias("host"), "n_blocks"
    )
    candidates = lookup(
        postings,
        targets.agg(F.bool_or("indexes").alias("host_indexes")),
        ["signature"],
        "inner",
    )
    candidates = (
        candidates.filter("indexes OR host_indexes")
        .select("node", "host", "n_blocks")
        .distinct()
    )
    assignments = candidates.join(members.select("node", "group", "number"), "node")
    assignments = assignments.filter(
        (F.col("host") != F.col("group")) | ~F.col("group.connected")
    )
    assignments = assignments.withColumn(
        "host_number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return _assign_tile_sides(
        assignments,
        _block_struct("group", "number"),
        _block_struct("host", "host_number"),
    )


def _assign_tile_sides(
    assignments: DataFrame, source: Column, host: Column
) -> DataFrame:
    """Return each assignment's ``tile`` and ``side``: -1 or 1 when comparing two blocks, 0 within one block."""
    tile = F.to_json(F.array(F.least(source, host), F.greatest(source, host)))
    side = F.when(source < host, -1).when(source > host, 1).otherwise(0)
    return assignments.select("node", tile.alias("tile"), side.alias("side"))


def _compare_tiles(
    nodes: DataFrame, seats: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Compare the nodes within each tile, given the node-to-tile assignments in ``seats``.

    Returns one row per tile and matched node, with its tile-local cluster ``root`` and, if counted, ``n_links``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, sides, n_copies = (
            tile[name].to_numpy() for name in ("node", "side", "n_copies")
        )
        verifier = SimilarityVerifier(tile["text"], tile["signatures"], similarity)
        roots = ids.copy()
        n_links = np.zeros(len(ids), np.int64)
        for i in range(1, len(ids)):
            candidates = np.flatnonzero(sides[:i] == -sides[i])
            matches = (
                verifier.linked(i, candidates)
                if count_links
                else verifier.reaching(i, candidates, roots[candidates])
            )
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                n_links[i] += n_copies[matches].sum()
                n_links[matches] += n_copies[i]
        return pa.table({"node": ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    tile_nodes = seats.join(
        nodes.select("node", "n_copies", "signatures", "text"), "node"
    )
    return tile_nodes.groupBy("tile").applyInArrow(
        compare_tile, "node long, root long, n_links long"
    )
