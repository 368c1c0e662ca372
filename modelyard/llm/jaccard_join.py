"""Exact Jaccard similarity self-join on word shingles, using a forest of count-vector R-trees.

A corpus does not fit in one tree, so shingle sets are partitioned into bounded-size shards with one tree each.
Shared cells (see ``JaccardThreshold.cells``) act as blocking keys that determine which trees a set must probe.
Links between distinct sets are found by tree search and verified against the actual shingles.

1. Deduplicate identical sets and filter out sets that share too few cells to have a match.
2. Co-locate sets that share cells in the same shard and self-join each tree. A family of sets too large for
   one shard is split into pieces, and a small sample of each piece is replicated to another shard.
3. Probe every other tree in which a set shares a cell with a set it is not yet connected to. The smaller
   component is sent to the larger one's shard, so a very large group of near-duplicates stays in place.

Link counting cannot skip already connected pairs in general, but does skip pairs within a clique (see ``cliques``).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.batches import to_list_array, chunked_udf
from modelyard.llm.cliques import find_cliques
from modelyard.llm.columns import sanitise_text
from modelyard.llm.components import connected_components
from modelyard.llm.count_tree import CountTree
from modelyard.llm.shingles import BANDS, JaccardThreshold, shingle_sets
from modelyard.operators.joins import join_lookup
from modelyard.operators.sampling import random_bits, uniform
from modelyard.plans.sizing import broadcast_if_small, join_few, without_few
from modelyard.plans.staging import stage, stage_with_total

SHARD_SHINGLES = 1 << 20
# Fixed per-set overhead in a shard, on top of the set's shingles.
_SET_WEIGHT = 128
_PROBES_PER_PIECE = 8
_PIECES_PER_HUB = 8
_HOT_KEY_SAMPLING = 128
_MAX_HOT_KEYS = 100_000
# Clique ids rank above all set ids, so individual sets probe a clique's shard and never the reverse.
_CLIQUE_ID_OFFSET = 1 << 62
_LINK_COUNTS_SCHEMA = "id bigint, n_links bigint, doc_id bigint, root bigint"


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate (doc_id, text) rows and return (doc_id, n_shingles, component_id).

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``similarity``. ``component_id`` is the smallest id in the connected component. Components are exact,
    but already connected pairs are not compared; use ``jaccard_links`` to count those links too.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated. Rows sharing
    an id are all retained and can link through any of their texts. Rows with a null id have a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    threshold = JaccardThreshold.at_least(similarity)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitise_text().alias("text")
    )
    signatures = _with_set_signatures(texts, ["id"], width, threshold)
    sets = signatures.filter(F.col("id").isNotNull() & (F.col("size") > 0))

    representatives = sets.groupBy("digest").agg(
        F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = join_lookup(
        sets.select("row", "id", "digest"),
        representatives.filter(F.col("copies") > 1),
        ["digest"],
    )
    exact_duplicates = stage(
        duplicate_groups.filter(F.col("row") != F.col("first.row")).select(
            "row", "id", F.col("first.id").alias("first")
        )
    )
    links = exact_duplicates.select("id", "first")
    postings = stage(
        _find_shared_cells(without_few(sets, exact_duplicates, ["row"]), threshold)
    )
    if not postings.isEmpty():
        links = links.union(
            _find_links_with_trees(texts, postings, width, threshold, shard_shingles)
        )
    return signatures.join(connected_components(links), "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping rows whose id is null or the smallest in their component.

    All columns are preserved. Null and empty texts have no links and are kept, and long texts are not truncated.
    Every row of a retained id is kept, and empty input produces empty output.
    """
    components = jaccard_components(docs, width=width, similarity=similarity)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return without_few(docs, duplicate_ids, ["doc_id"])


def jaccard_link_counts(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Count the other rows directly linked to each (doc_id, text) row and return (doc_id, n_links).

    Links are defined as in ``jaccard_components``. Each is verified once, in the tree of one of its two sets, and
    counted there without outputting the pair. Identical sets are deduplicated first, and near-duplicates within half
    the maximum distance of their group's pivot are counted together in linear time. More distant near-duplicates are
    each compared with their whole group, distributed over bounded-size tasks.

    Rows with a null id or no words have no links. The threshold is inclusive, and long texts are not truncated.
    Duplicate rows link to each other. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_link_counts(
        docs, width, JaccardThreshold.at_least(similarity), shard_shingles
    )[0].select("doc_id", "n_links")


def jaccard_links(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for (doc_id, text) rows in a single search pass.

    Combines the outputs of ``jaccard_components`` and ``jaccard_link_counts`` for the same cost as the latter.
    """
    link_counts, links = _compute_link_counts(
        docs, width, JaccardThreshold.at_least(similarity), shard_shingles
    )
    return link_counts.join(
        connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        "n_links",
    )


def _compute_link_counts(
    docs: DataFrame, width: int, threshold: JaccardThreshold, shard_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, size, n_links) per row, and an edge list sufficient to recover the connected components."""
    keys = ["doc_id", "content"]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    signatures = _with_set_signatures(texts, keys, width, threshold).withColumnRenamed(
        "row", "id"
    )
    signatures = signatures.withColumn(
        "digest",
        F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")),
    )
    distinct_sets = stage(
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min(F.struct("id", *keys, "cells")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
    )
    counts = distinct_sets.select("id", (F.col("copies") - 1).alias("n_links"))
    duplicate_roots = distinct_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("root")
    )
    links = join_lookup(
        signatures.select("doc_id", "digest"), duplicate_roots, ["digest"]
    ).select("doc_id", "root")
    postings = stage(_find_shared_cells(distinct_sets, threshold))

    def with_texts(subset: DataFrame) -> DataFrame:
        return join_few(
            texts, distinct_sets.select(*keys, "id", "copies").join(subset, "id"), keys
        ).drop("content")

    if not postings.isEmpty():
        cliques = find_cliques(postings, with_texts, width, threshold)
        assignments = _assign_shards(postings, shard_shingles).join(
            cliques, "id", "left"
        )
        assignments = stage(
            assignments.withColumn(
                "component", F.coalesce(F.col("leader") + _CLIQUE_ID_OFFSET, "id")
            ).drop("leader")
        )
        sets = with_texts(assignments.select("id")).distinct()
        cross_shard_probes = _route_probes(
            postings, assignments.withColumn("rank", F.col("component"))
        )
        tiles = _build_tiles(
            stage(
                cross_shard_probes.union(assignments.select(cross_shard_probes.columns))
            ),
            assignments,
            shard_shingles,
        )
        grouped_tiles = join_lookup(tiles, sets, ["id"]).groupBy("shard", "part")
        matches = grouped_tiles.applyInArrow(
            lambda tile: _count_tile_links(tile, width, threshold), _LINK_COUNTS_SCHEMA
        )
        matches = stage(
            matches.union(_count_clique_links(distinct_sets.join(cliques, "id")))
        )
        counts = counts.union(matches.select("id", "n_links"))
        links = links.union(matches.select("doc_id", "root"))
    totals = (
        counts.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(distinct_sets.select("id", "digest"), "id")
    )
    link_counts = join_lookup(
        signatures.select("doc_id", "size", "digest"),
        totals.filter("n_links > 0"),
        ["digest"],
        "left",
    )
    return (
        link_counts.select(
            "doc_id", "size", F.coalesce("n_links", F.lit(0)).alias("n_links")
        ),
        links,
    )


def _count_clique_links(members: DataFrame) -> DataFrame:
    """Count the links within each clique, giving the result ``_count_tile_links`` would for those pairs."""
    totals = members.groupBy("leader").agg(
        F.sum("copies").alias("rows"), F.min("doc_id").alias("root")
    )
    return join_lookup(members, totals, ["leader"]).select(
        "id", F.col("rows") - F.col("copies"), "doc_id", "root"
    )


def _with_set_signatures(
    texts: DataFrame, keys: list[str], width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return a staged DataFrame of ``keys``, a unique ``row`` id, and each shingle set's size, digest and cells."""
    signature_udf = chunked_udf(
        partial(_compute_set_signatures, width, threshold),
        "size bigint, digest binary, cells array<bigint>",
    )
    signatures = texts.select(*keys, signature_udf("text").alias("set"))
    return stage(
        signatures.select(F.monotonically_increasing_id().alias("row"), *keys, "set.*")
    )


def _compute_set_signatures(
    width: int, threshold: JaccardThreshold, texts: pa.Array
) -> pa.Array:
    sets = shingle_sets(texts, width)
    cells = [threshold.cells(shingles) for shingles in sets]
    fields = {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "cells": to_list_array(
            np.array([len(set_cells) for set_cells in cells]), np.concatenate(cells)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_shared_cells(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return (id, weight, cell, leader) for cells shared by distinct sets. The leader is the cell's smallest id."""
    # Detect hot cells from a sample. They are known to be shared, so skip counting them exactly to avoid skew.
    hot_cells = (
        sets.filter(F.pmod(F.xxhash64("digest"), F.lit(_HOT_KEY_SAMPLING)) == 0)
        .select("id", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(
            (F.count("*") * _HOT_KEY_SAMPLING).alias("crowd"),
            F.min("id").alias("crowd_leader"),
        )
        .filter(F.col("crowd") > 2 * _HOT_KEY_SAMPLING)
        .orderBy(F.desc("crowd"), "cell")
        .limit(_MAX_HOT_KEYS)
    )
    cell_window = Window.partitionBy(
        "cell", F.when(F.col("crowd").isNotNull(), F.col("id"))
    )
    shared_cells = (
        sets.select("id", F.explode("cells").alias("cell"))
        .join(F.broadcast(hot_cells), "cell", "left")
        .select(
            "id",
            "cell",
            F.coalesce("crowd", F.count("*").over(cell_window)).alias("members"),
            F.coalesce("crowd_leader", F.min("id").over(cell_window)).alias("leader"),
        )
        .filter(F.col("members") > 1)
    )
    # Prefix filtering: similar sets still share a cell after dropping their most frequent spare cells, which hold boilerplate.
    num_spare_cells = F.get(
        F.array(
            *[
                F.lit(threshold.spare_cells(band)).cast("bigint")
                for band in range(BANDS)
            ]
        ),
        F.col("band"),
    )
    return (
        shared_cells.groupBy(
            "id", F.pmod("cell", F.lit(BANDS)).cast("int").alias("band")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("members", "cell", "leader"))).alias(
                "cells"
            )
        )
        .filter(F.size("cells") > num_spare_cells)
        .select(
            "id",
            (F.pow(2, F.col("band")).cast("bigint") + _SET_WEIGHT).alias("weight"),
            F.inline(
                F.slice("cells", 1, (F.size("cells") - num_spare_cells).cast("int"))
            ),
        )
        .drop("members")
    )


def _find_links_with_trees(
    texts: DataFrame,
    postings: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    max_weight: int,
) -> DataFrame:
    def search_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
        return tiles.groupBy(*keys).applyInArrow(
            lambda tile: _search_tile(tile, width, threshold), "id bigint, root bigint"
        )

    sets = stage(
        join_few(texts, _assign_shards(postings, max_weight), ["id"]).distinct()
    )
    local_tiles = sets.select(
        F.explode(F.array_distinct(F.array("shard", "scouted"))).alias("shard"),
        F.col("id").alias("component"),
        F.lit(True).alias("indexed"),
        F.lit(True).alias("probing"),
        "text",
    )
    initial_components = connected_components(search_tiles(local_tiles, "shard"))

    assignments = sets.select("id", "family", "shard", "weight").join(
        initial_components, "id", "left"
    )
    assignments = stage(
        assignments.withColumn("component", F.coalesce("component", "id"))
    )
    component_sizes = assignments.groupBy("component").agg(F.count("*").alias("sets"))
    ranked = join_lookup(assignments, component_sizes, ["component"]).withColumn(
        "rank", F.struct("sets", "component")
    )
    probes = stage(_route_probes(postings, ranked))
    if probes.isEmpty():
        return initial_components
    tiles = join_lookup(
        _build_tiles(probes, assignments, max_weight), sets.select("id", "text"), ["id"]
    )
    return initial_components.union(search_tiles(tiles, "shard", "part"))


def _assign_shards(postings: DataFrame, max_weight: int) -> DataFrame:
    """Assign each set to a shard and return (id, weight, family, shard, scouted).

    ``scouted`` is the shard that a sampled set is replicated to. For all other sets it equals ``shard``.
    """
    set_weights = postings.groupBy("id").agg(
        F.max("weight").alias("weight"), F.min("leader").alias("family")
    )
    sets, total_weight = stage_with_total(set_weights, F.sum("weight"))
    num_shards = math.ceil(2 * total_weight / max_weight)
    piece_weight = max_weight / 2
    families = sets.groupBy("family").agg(
        F.ceil(F.sum("weight") / piece_weight).alias("pieces")
    )

    def get_shard(piece: Column) -> Column:
        return (F.pmod(F.xxhash64("family"), F.lit(num_shards)) + piece) % num_shards

    piece = F.pmod(random_bits("piece", ["id"]), F.coalesce("pieces", F.lit(1)))
    is_sampled = (
        uniform("scout", ["id"]) < F.col("weight") * _PROBES_PER_PIECE / piece_weight
    )
    hub_piece = F.when(is_sampled, F.floor(piece / _PIECES_PER_HUB)).otherwise(piece)
    with_piece_counts = join_lookup(
        sets, families.filter(F.col("pieces") > 1), ["family"], "left"
    )
    return with_piece_counts.select(
        "id",
        "weight",
        "family",
        get_shard(piece).alias("shard"),
        get_shard(hub_piece).alias("scouted"),
    )


def _route_probes(postings: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return (id, component, weight, shard) for each other shard where a set may match one of higher ``rank``.

    Sets in the same piece of a family share most of their cells, so routes are computed once per piece.
    """
    piece_keys = ["family", "shard"]
    members = stage(postings.select("id", "cell").join(ranked, "id"))

    cell_stats = members.groupBy("cell").agg(
        F.max("rank").alias("top"), (F.min("shard") < F.max("shard")).alias("spread")
    )
    lower_ranked = stage(
        join_lookup(members, cell_stats.filter("spread"), ["cell"]).filter(
            F.col("rank") < F.col("top")
        )
    )
    target_shards = members.groupBy("cell", F.col("shard").alias("host")).agg(
        F.max("rank").alias("host_rank")
    )
    should_probe = (F.col("host") != F.col("shard")) & (
        F.col("rank") < F.col("host_rank")
    )
    routes = (
        join_lookup(
            lower_ranked.groupBy("cell", *piece_keys).agg(F.min("rank").alias("rank")),
            target_shards,
            ["cell"],
        )
        .filter(should_probe)
        .groupBy(*piece_keys, "host")
        .agg(F.max("host_rank").alias("host_rank"))
    )
    probe_sets = lower_ranked.select(
        "id", "component", "weight", "rank", *piece_keys
    ).distinct()
    probes = join_lookup(probe_sets, routes, piece_keys).filter(should_probe)
    return probes.select("id", "component", "weight", F.col("host").alias("shard"))


def _build_tiles(
    probes: DataFrame, assignments: DataFrame, max_weight: int
) -> DataFrame:
    """Split each shard's probes into parts of bounded weight and replicate the shard's sets to every part."""
    part_counts = broadcast_if_small(
        probes.groupBy("shard").agg(F.ceil(F.sum("weight") / max_weight).alias("parts"))
    )
    probe_side = probes.join(part_counts, "shard").select(
        "id",
        "component",
        "shard",
        F.pmod(random_bits("part", ["id"]), "parts").alias("part"),
        F.lit(False),
    )
    build_side = assignments.join(part_counts, "shard").select(
        "id",
        "component",
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
        F.lit(True),
    )
    tiles = probe_side.union(build_side).toDF(
        "id", "component", "shard", "part", "indexed"
    )
    return tiles.withColumn("probing", ~F.col("indexed"))


def _search_tile(tile: pa.Table, width: int, threshold: JaccardThreshold) -> pa.Table:
    """Build a tree from the ``indexed`` rows, query it with the ``probing`` rows, and return the component merges."""
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    indexed_rows = np.flatnonzero(tile["indexed"].to_numpy())
    tree = CountTree([sets[row] for row in indexed_rows], threshold)
    has_probed = np.zeros(len(tile), bool)
    for row in np.flatnonzero(tile["probing"].to_numpy()):
        has_probed[row] = True
        candidate_mask = ((components != components[row]) & ~has_probed)[indexed_rows]
        if len(matches := tree.similar(sets[row], candidate_mask)):
            _merge(components, row, indexed_rows[matches])
    changes = np.unique(
        np.column_stack([initial_components, components])[
            initial_components != components
        ],
        axis=0,
    )
    return pa.table({"id": changes[:, 0], "root": changes[:, 1]})


def _merge(components: np.ndarray, row: int, linked_rows: np.ndarray) -> None:
    labels = np.append(components[linked_rows], components[row])
    if labels.min() < labels.max():
        components[np.isin(components, labels, kind="sort")] = labels.min()


def _count_tile_links(
    tile: pa.Table, width: int, threshold: JaccardThreshold
) -> pa.Table:
    """Count links from a tile's probing sets to its indexed sets with a greater ``component``, at both endpoints.

    A set's ``root`` is the smallest document id reachable through these links.
    """
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    ids, copies, components = (
        tile[name].to_numpy() for name in ("id", "copies", "component")
    )
    indexed_rows = np.flatnonzero(tile["indexed"].to_numpy())
    tree = CountTree([sets[row] for row in indexed_rows], threshold)
    indexed_components = components[indexed_rows]
    counts = np.zeros(len(tile), np.int64)
    roots = tile["doc_id"].to_numpy().copy()
    for row in np.flatnonzero(
        tile["probing"].to_numpy() & (components < indexed_components.max())
    ):
        matches = indexed_rows[
            tree.similar(sets[row], indexed_components > components[row])
        ]
        counts[row] += copies[matches].sum()
        counts[matches] += copies[row]
        _merge(roots, row, matches)
    return pa.table(
        {"id": ids, "n_links": counts, "doc_id": tile["doc_id"], "root": roots}
    ).filter(counts > 0)
