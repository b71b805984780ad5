"""Exact self-join of documents on the Jaccard similarity of their word shingles.

No step introduces false negatives:

1. Prune documents that have too many unique shingles to reach the threshold.
2. Deduplicate documents with identical shingle sets into one node.
3. Generate candidates by prefix filtering (Xiao et al., WWW 2008): matching sets share one of their
   rarest shingles and the size band of the smaller set. The sets in each such bucket are grouped by
   its leader, and appear once per group however many buckets they share.
4. Split candidate groups into tiles and verify pairs with bitmaps and sorted intersections.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlake.functions.numbers import coalesce_zero
from exprlake.llm.set_tiles import link_across, find_tile_components, list_links
from exprlake.llm.shingles import (
    hash_threshold,
    compute_shingle_sets,
    count_unique_in_sets,
    count_unique_in_texts,
)
from exprlake.llm.words import to_list_array, sanitize_text, rebatch_by_text_size
from exprlake.operators.components import connected_components
from exprlake.session import write_with_metrics, write_through
from exprlake.skew import (
    LookupTable,
    TileInput,
    compare_in_tiles,
    first_per_group,
    adaptive_skew_join,
    union_by_name,
    with_row_number,
)

# Sets within a tile are compared pairwise, so tiles are kept small. Each side of a two-sided tile
# is replicated for the other, so larger sides reduce the replication cost.
TILE_SHINGLES = 1_000_000
TILE_SETS = 128
SIDE_SETS = 1024

# Documents are pruned if more than 40% of their shingles occur in no other document.
_EXPECTED_UNIQUE_FRACTION = 0.4
_CANDIDATE_GROUP_KEYS = ["leader", "band"]
_EDGE_SCHEMA = "a long, b long, similarity double"


def _row_identity() -> Column:
    return F.array(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("identity")


def _counted_fraction(threshold: Fraction) -> float:
    return min(max((1 - threshold) / _EXPECTED_UNIQUE_FRACTION, 0.05), 1.0)


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's set ``size`` and, unless it is pruned, its ``shingles`` and ``digest``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            n_shared = sizes - np.asarray(batch["n_unique"])
            is_candidate = (
                n_shared * threshold.denominator >= sizes * threshold.numerator
            )
            sets = to_list_array(
                shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
            )
            digests = [None] * len(batch)
            for row in np.flatnonzero(sizes * is_candidate).tolist():
                digests[row] = hashlib.sha256(np.asarray(sets[row].values)).digest()[
                    :16
                ]
            columns = [
                batch["identity"],
                pa.array(sizes),
                pa.array(digests, pa.binary()),
                sets,
            ]
            yield pa.record_batch(columns, ["identity", "size", "digest", "shingles"])

    unique_counts = LookupTable(
        count_unique_in_texts(docs, width, _counted_fraction(threshold)), ["doc_id"]
    )
    texts = unique_counts.join(
        docs.select(F.col("doc_id").cast("long"), "text"), "left"
    )
    texts = texts.select(
        _row_identity(),
        sanitize_text().alias("text"),
        coalesce_zero("n_unique").alias("n_unique"),
    )
    schema = "identity array<long>, size long, digest binary, shingles array<long>"
    sets = texts.mapInArrow(shingle_batches, schema)
    return write_through(sets.withColumn("row", F.monotonically_increasing_id()))


def _compute_prefixes(
    nodes: DataFrame, total_size: int, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a match.

    All sets use the same global order: unique shingles first, then a fraction of the hash range by
    ascending frequency, then the rest by hash. If a shingle is the first one shared, the number of
    shingles from it to the end of the set is an upper bound on the ``overlap``.
    """

    def meets_threshold(overlap: Column) -> Column:
        return overlap * threshold.denominator >= F.col("size") * threshold.numerator

    max_hash = hash_threshold(_counted_fraction(threshold))
    size = F.col("size")
    prefix_candidates = F.filter(
        "shingles", lambda shingle, i: (shingle <= max_hash) | meets_threshold(size - i)
    )
    unique_counts = LookupTable(count_unique_in_sets(nodes, total_size), ["node"])
    sets = unique_counts.join(nodes.withColumn("shingles", prefix_candidates), "left")
    sets = sets.withColumn("shared", size - coalesce_zero("n_unique")).where(
        meets_threshold(F.col("shared"))
    )

    shingles = sets.select(
        "node", "size", "shared", F.explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").count().where("count > 1")
    frequency = F.when(F.col("shingle") <= max_hash, F.col("count")).asc_nulls_last()
    rank = F.row_number().over(Window.partitionBy("node").orderBy(frequency, "shingle"))
    ranked = adaptive_skew_join(shingles, frequencies.hint("merge"), ["shingle"])
    return ranked.withColumn("overlap", ranked.shared - rank + 1).where(
        meets_threshold(F.col("overlap"))
    )


def _assign_size_bands(prefix: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each prefix shingle into every size ``band`` the smaller set of a pair can fall in.

    ``reach`` is the size of the largest set for which the overlap would meet the threshold.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def size_band(size: Column) -> Column:
        return F.floor(F.log(size) / max(-2 * math.log(threshold), 0.1))

    size = F.col("size")
    max_match_size = F.expr(
        f"overlap * {numerator + denominator} div {numerator} - size"
    )
    min_match_size = F.expr(
        f"(size * {numerator} + {denominator - 1}) div {denominator}"
    )
    bands = F.sequence(
        size_band(min_match_size), size_band(F.least(size, max_match_size))
    )
    entries = prefix.select(
        "shingle", "node", size, max_match_size.alias("reach"), F.explode(bands)
    )
    entries = entries.withColumnRenamed("col", "band")
    return entries.withColumn(
        "is_host", (F.col("band") == size_band(size)) & (F.col("reach") >= size)
    )


def _build_candidate_groups(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``leader, band, node, size, reach`` rows such that every matching pair shares a group.

    ``is_host`` marks sets that can be the smaller of a pair in their bucket. The leader is the host
    with the most slack (``reach - size``), which in a cluster of near duplicates is the set closest
    to all the others.
    """
    bucket_keys = ["shingle", "band"]
    entries = write_through(_assign_size_bands(prefixes, threshold))
    slack = F.struct(F.col("reach") - F.col("size"), "node")
    buckets = entries.where("is_host").groupBy(*bucket_keys)
    buckets = buckets.agg(
        F.max(slack)["node"].alias("leader"),
        F.min("size").alias("low"),
        F.max("reach").alias("high"),
    )
    members = adaptive_skew_join(entries, buckets.hint("merge"), bucket_keys)
    members = members.where(
        "size BETWEEN low AND high AND reach >= low AND node != leader"
    )
    members = members.groupBy(*_CANDIDATE_GROUP_KEYS, "node", "size").agg(
        F.max("reach").alias("reach")
    )
    return write_through(members)


def _materialize_and_group_nodes(
    nodes: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized nodes and their groups from :func:`_build_candidate_groups`."""
    nodes, metrics = write_with_metrics(
        write_through, nodes, size=coalesce_zero(F.sum("size"))
    )
    return nodes, _build_candidate_groups(
        _compute_prefixes(nodes, metrics["size"], threshold), threshold
    )


def _tile_fraction(max_sets: int) -> Column:
    return F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / max_sets))


def _find_unmatched_member_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare members not yet connected to their leader with the rest of their candidate group.

    Each group is split into tiles by set size, and an unmatched member probes tiles only up to its
    ``reach``. A member that is many edits away from a cluster of near duplicates therefore skips
    that cluster.
    """
    member_cols = [*_CANDIDATE_GROUP_KEYS, "node", "root", "size"]
    size_markers = union_by_name(
        members.selectExpr(*member_cols, "size AS mark", "false AS visits"),
        members.where("root != leader").selectExpr(
            *member_cols, "reach AS mark", "true AS visits"
        ),
    )
    ranked = with_row_number(
        size_markers, _CANDIDATE_GROUP_KEYS, ["mark", "visits", "node"]
    )
    join_keys = [*_CANDIDATE_GROUP_KEYS, "node"]
    ranked = LookupTable(ranked, join_keys).join(members.select(*join_keys, "shingles"))
    tile_index = F.floor(F.col("position") / SIDE_SETS)
    tiles = F.sequence(F.when(F.col("visits"), 0).otherwise(tile_index), tile_index)
    tiled = ranked.withColumn("tile", F.explode(tiles))
    tiled = tiled.withColumn("tile", F.array(*_CANDIDATE_GROUP_KEYS, "tile"))
    fraction = _tile_fraction(SIDE_SETS)
    sides = (
        TileInput(tiled.where(predicate), ["node"], fraction)
        for predicate in ("visits", "NOT visits")
    )
    return compare_in_tiles(
        "tile", *sides, partial(link_across, threshold), "node long, root long"
    )


def _links(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges between nodes to recover the connected components.

    The leader is replicated to every tile of a large candidate group. Members that connect to it
    there need no further comparison with each other, so only the rest are compared across tiles.
    """
    nodes, members = _materialize_and_group_nodes(nodes, threshold)
    n_tiles = F.ceil(F.sum(_tile_fraction(TILE_SETS))).alias("tiles")
    large_groups = LookupTable(
        members.groupBy(*_CANDIDATE_GROUP_KEYS).agg(n_tiles).where("tiles > 1"),
        _CANDIDATE_GROUP_KEYS,
    )

    assignments = large_groups.join(members, "left", spread=["node"]).select(
        *_CANDIDATE_GROUP_KEYS,
        coalesce_zero(F.pmod(F.xxhash64("node"), F.col("tiles"))).alias("tile"),
        F.isnotnull("tiles").alias("divided"),
        "node",
        "reach",
    )
    leaders = assignments.withColumn("node", F.col("leader")).drop("reach").distinct()
    tiled = LookupTable(union_by_name(assignments, leaders), ["node"]).join(nodes)
    schema = ", ".join([*map(" ".join, tiled.dtypes), "root long"])
    components = tiled.groupBy(*_CANDIDATE_GROUP_KEYS, "tile")
    components = write_through(
        components.applyInArrow(
            lambda tile: find_tile_components(threshold, tile), schema
        )
    )
    edges = components.select("node", "root")
    if large_groups.is_empty:
        return edges
    return edges.union(
        _find_unmatched_member_edges(
            components.where("divided AND node != leader"), threshold
        )
    )


def _find_all_edges(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matching pair of nodes ``a`` and ``b`` once, with its ``similarity``."""
    nodes, members = _materialize_and_group_nodes(nodes, threshold)
    group_key = F.array(*_CANDIDATE_GROUP_KEYS).alias("gathering")
    assignments = members.select(
        group_key, F.explode(F.array("node", "leader")).alias("node")
    )
    candidates = write_through(
        LookupTable(assignments.distinct(), ["node"]).join(nodes)
    )
    side = TileInput(candidates, ["node"], _tile_fraction(SIDE_SETS))
    edges = compare_in_tiles(
        "gathering", side, side, partial(list_links, threshold), _EDGE_SCHEMA
    )
    return write_through(edges.distinct())


class _ShingleSets(NamedTuple):
    """Pruned rows (``alone``), candidate ``rows`` with their ``node``, and distinct ``nodes``."""

    alone: DataFrame
    rows: DataFrame
    nodes: DataFrame
    threshold: Fraction


def _deduplicate_sets(docs: DataFrame, width: int, threshold: float) -> _ShingleSets:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width positive."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = _build_shingle_sets(docs, width, exact_threshold)
    candidates = sets.where(F.isnotnull("digest"))
    node_by_digest = LookupTable(
        candidates.groupBy("digest").agg(F.min("row").alias("node")), ["digest"]
    )
    rows = node_by_digest.join(candidates)
    nodes = rows.where("row = node").select("node", "size", "shingles")
    return _ShingleSets(sets.where(F.isnull("digest")), rows, nodes, exact_threshold)


def _assign_components(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pruned rows, and the rest with their component's minimum identity as ``first``."""
    sets = _deduplicate_sets(docs, width, threshold)
    components = LookupTable(
        connected_components(_links(sets.nodes, sets.threshold)), ["node"]
    )
    rows = components.join(sets.rows, "left")
    rows = rows.select(
        "identity", "size", F.coalesce("component", "node").alias("component")
    )
    sort_key = F.struct(F.isnull(F.col("identity")[0]), "identity")
    representatives = rows.groupBy("component").agg(
        F.min(sort_key)["identity"].alias("first")
    )
    return sets.alone, LookupTable(representatives, ["component"]).join(rows)


class SimilarityJoin(NamedTuple):
    """All matches in a corpus, without expanding exact duplicates into pairs.

    Rows with identical shingle sets form an equivalence class, identified by their smallest id.
    ``members`` has each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it
    matches. ``pairs`` has one ``left_id, right_id, similarity`` row per pair of matching classes.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Return all matches, handling edge cases as :func:`find_near_duplicate_components` does.

    ``left_id`` is the smaller id, with nulls sorted last. A cluster of distinct near duplicates
    that all match produces a quadratic number of pairs; if only the clusters are needed, compute
    the components instead.
    """
    sets = _deduplicate_sets(docs, width, threshold)
    doc_id = F.col("identity")[0].alias("doc_id")
    class_stats = F.struct(
        F.min(doc_id).alias("id"), F.count("*").alias("rows"), "node"
    ).alias("class")
    classes = LookupTable(sets.rows.groupBy("node").agg(class_stats), ["node"])
    edges = _find_all_edges(sets.nodes, sets.threshold)
    for endpoint in "ab":
        edges = classes.join(edges.withColumnRenamed(endpoint, "node"))
        edges = edges.drop("node").withColumnRenamed("class", endpoint)
    ids = F.array_sort(F.array("a.id", "b.id"))
    pairs = edges.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
    )

    endpoints = (F.struct(f"{src}.node", f"{dst}.rows") for src, dst in ("ab", "ba"))
    neighbor_counts = edges.select(F.inline(F.array(*endpoints))).groupBy("node")
    neighbor_counts = LookupTable(
        neighbor_counts.agg(F.sum("rows").alias("beyond")), ["node"]
    )
    n_links = (F.col("class.rows") - 1 + coalesce_zero("beyond")).alias("n_links")
    members = neighbor_counts.join(classes.join(sets.rows), "left")
    members = members.select(doc_id, F.col("class.id").alias("class_id"), n_links)
    return SimilarityJoin(
        members.union(sets.alone.select(doc_id, doc_id, F.lit(0))), pairs
    )


def find_near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the smallest id in its connected component.

    Two rows match if the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. Null and blank texts match nothing. Each row is a document, even if its id is
    duplicated or null; ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    pruned, candidates = _assign_components(docs, width, threshold)
    columns = ("identity[0] AS doc_id", "size AS n_shingles")
    return pruned.selectExpr(*columns, "identity[0] AS component_id").unionByName(
        candidates.selectExpr(*columns, "first[0] AS component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row, with the smallest id, per :func:`find_near_duplicate_components` group."""
    _, candidates = _assign_components(docs, width, threshold)
    is_representative = F.col("identity") == F.col("first")
    duplicates = candidates.groupBy(
        "identity", is_representative.alias("stays")
    ).count()
    duplicates = LookupTable(duplicates.where("NOT stays OR count > 1"), ["identity"])
    tied_representatives = LookupTable(
        duplicates.table.where("stays").select("identity"), ["identity"]
    )

    rows = docs.select(F.struct("*").alias("row"), _row_identity())
    deduplicated = first_per_group(
        tied_representatives.pick(rows), ["identity"], [F.col("row").cast("string")]
    )
    return duplicates.join(rows, "left_anti").unionByName(deduplicated).select("row.*")
