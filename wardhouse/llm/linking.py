"""Cluster similar documents from posting lists without enumerating all pairs in each list.

Each document has a key vector and is indexed under some of its (coordinate, value) pairs. Two
documents are linked if they share a posting list, enough of their keys collide, and their full
shingle sets meet the similarity threshold. Only the connected components are needed, so nearly all
pairwise comparisons can be skipped:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of a posting list is compared with the list's most representative member, its hub.
   This resolves a group of near-duplicates of any size in linear time.
3. Members that do not match their hub are compared with the hub's other members in tiles (pairs of
   blocks) of bounded size, so no edge is missed. Each tile returns a spanning forest.
4. If a hub has many unmatched members, such as pages from one template, an exact bound first prunes
   the members that cannot match each other (see `crowds`), and their tiles are never generated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardhouse.llm.arrays import intersection_sizes
from wardhouse.llm.crowds import assign_home_hubs, with_pruning_columns
from wardhouse.llm.minhash import MinHash
from wardhouse.llm.tables import attach, store, materialize_result
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join

BLOCK_ROWS = 256

_POSTING_KEYS = ["coordinate", "value"]
_TILE_KEYS = ["hub", "first_block", "second_block"]
_TILE_MEMBER_COLUMNS = [
    *_TILE_KEYS,
    "block",
    "doc_id",
    "home",
    "similarity",
    "size",
    "shared",
]
# Replicating a member to this many tiles shuffles about as many bytes as counting its shingles.
_FEW_BLOCKS = 8
# Distributed graph contraction runs until this many edges remain; a single task handles the rest.
_LAST_LINKS = 100_000

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class PostingScheme:
    """The candidate generation strategy for a similarity join.

    `keys` maps a signature to its key vector. `posted` takes the coordinates at which a document
    shares its key with another, shortest posting list first, and returns those to index it under.
    Candidate pairs must collide on at least `min_collisions` keys.
    """

    minhash: MinHash
    keys: Callable[[Column], Column]
    posted: Callable[[Column], Column]
    min_collisions: int


def cluster_by_similarity(
    documents: DataFrame,
    scheme: PostingScheme,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `doc_id` with its `n_rows`, `n_shingles` and `component_id`.

    `component_id` is the minimum id in the document's connected component, where edges require a
    Jaccard similarity of at least `threshold`. Texts that are null or have no words match nothing.
    Rows with a null id are dropped. Rows with the same id count as one document, represented by
    one of their texts, chosen deterministically. `block_rows` controls the tile size and does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def build_clusters() -> DataFrame:
        sketches = store(_compute_sketches(texts, scheme))
        nodes = store(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("low", "high")
            .agg(F.min("doc_id").alias("doc_id"), first("keys").alias("keys"))
        )
        entries = store(_build_postings(nodes, scheme))
        profiles = store(_build_profiles(texts, entries, scheme.minhash))
        spokes = store(
            _compare_to_hubs(profiles, scheme.min_collisions, min_similarity)
        )
        members = with_pruning_columns(
            spokes, profiles, min_similarity, _FEW_BLOCKS * block_rows
        )
        tile_members = _seats(members, profiles, block_rows)
        tile_edges = _find_tile_edges(
            tile_members, profiles, scheme.min_collisions, min_similarity
        )
        edges = tile_edges.union(spokes.filter("linked").select("doc_id", "hub"))
        return _assign_component_ids(sketches, nodes, edges)

    return materialize_result(documents.sparkSession, build_clusters)


def _compute_sketches(texts: DataFrame, scheme: PostingScheme) -> DataFrame:
    sketched = texts.select("doc_id", scheme.minhash.sketch("text").alias("sketch"))
    keys = scheme.keys(col("sketch.signature")).alias("keys")
    return (
        sketched.groupBy("doc_id")
        .agg(
            F.min(struct("sketch.digest", "sketch.n_shingles", keys)).alias("sketch"),
            count("*").alias("n_rows"),
        )
        .select(
            "doc_id", "n_rows", "sketch.digest.*", "sketch.n_shingles", "sketch.keys"
        )
    )


def _build_postings(nodes: DataFrame, scheme: PostingScheme) -> DataFrame:
    """Return nodes with at least one posting, with their coordinates and typicality score."""
    postings = nodes.select("doc_id", posexplode("keys").alias(*_POSTING_KEYS))
    shared_lists = store(
        postings.groupBy(*_POSTING_KEYS).count().filter(col("count") > 1)
    )
    lists_by_doc = (
        skew_join(postings, shared_lists, _POSTING_KEYS, "inner")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "coordinate"))).alias("lists"),
            F.sum("count").alias("typicality"),
        )
    )
    posted = scheme.posted(col("lists.coordinate"))
    return (
        lists_by_doc.select("doc_id", "typicality", posted.alias("posted"))
        .filter(F.size("posted") > 0)
        .join(nodes.select("doc_id", "keys"), "doc_id")
    )


def _build_profiles(
    texts: DataFrame, entries: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the keys, hubs and shingle set of each document that shares a posting list.

    Shingle sets of documents without postings are never stored or shuffled.
    """
    members = entries.select(
        "doc_id", "typicality", inline(transform("posted", _posting_key_at))
    )
    hub_id = F.max(struct("typicality", "doc_id"))["doc_id"]
    hubs = members.groupBy(*_POSTING_KEYS).agg(
        when(count("*") > 1, hub_id).alias("hub")
    )
    lists_by_doc = (
        skew_join(
            members.drop("typicality"), store(hubs.dropna()), _POSTING_KEYS, "inner"
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("coordinate", "hub")).alias("lists"))
    )
    return (
        attach(texts, entries.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", minhash.full_set("text").alias("set"))
        .groupBy("doc_id")
        .agg(min_by("set.shingles", "set.digest").alias("shingles"))
        .join(entries.select("doc_id", "keys"), "doc_id")
        .join(lists_by_doc, "doc_id")
    )


def _posting_key_at(coordinate: Column) -> Column:
    return struct(
        coordinate.alias("coordinate"), get("keys", coordinate).alias("value")
    )


def _compare_to_hubs(
    profiles: DataFrame, min_collisions: int, least: Fraction
) -> DataFrame:
    """Return each (document, hub) pair with the document's `size`, `similarity` and `linked`."""
    members = profiles.withColumn(
        "hub", explode(array_except("lists.hub", array("doc_id")))
    )
    hubs = profiles.filter(array_contains("lists.hub", col("doc_id"))).select(
        col("doc_id").alias("hub"),
        col("keys").alias("hub_keys"),
        col("shingles").alias("hub_shingles"),
    )
    collisions = F.size(
        array_remove(zip_with("keys", "hub_keys", lambda a, b: a == b), False)
    )
    pairs = skew_join(members.drop("lists"), hubs, "hub", "inner").withColumns(
        {
            "common": F.size(array_intersect("shingles", "hub_shingles")).cast("long"),
            "sizes": F.size("shingles").cast("long") + F.size("hub_shingles"),
        }
    )
    common, sizes = col("common"), col("sizes")
    is_linked = (collisions >= min_collisions) & _meets_jaccard_threshold(
        common, sizes, least
    )
    size = F.size("shingles").cast("long")
    output_columns = alias_columns(
        size=size, similarity=common / (sizes - common), linked=is_linked
    )
    return pairs.select("doc_id", "hub", *output_columns)


def _meets_jaccard_threshold(
    common: _Numbers, sizes: _Numbers, least: Fraction
) -> _Numbers:
    """Check `common / (sizes - common) >= least` using integer arithmetic."""
    return common * (least.denominator + least.numerator) >= sizes * least.numerator


def _seats(spokes: DataFrame, profiles: DataFrame, block_rows: int) -> DataFrame:
    """Assign hub members to tiles, returning one row per (tile, member).

    Hubs without active members are skipped. Active members are hashed into a hub's first blocks
    and passive members into the rest. A tile pairs a block of active members with any block.
    """
    active = col("active")
    active_blocks = col("active_blocks")
    active_hubs = store(
        spokes.groupBy("hub")
        .agg(
            ceil(count_if(active) / block_rows).alias("active_blocks"),
            ceil(count_if(~active) / block_rows).alias("passive_blocks"),
            count("*").alias("members"),
        )
        .filter("active_blocks > 0 AND members > 1")
    )
    doc_hash = xxhash64("doc_id")
    block = when(~active, active_blocks + pmod(doc_hash, "passive_blocks"))
    paired_blocks = active_blocks + when(active, col("passive_blocks")).otherwise(0)
    return (
        assign_home_hubs(skew_join(spokes, active_hubs, "hub", "inner"), spokes)
        .join(profiles.drop("shingles"), "doc_id")
        .withColumn("block", block.otherwise(pmod(doc_hash, active_blocks)))
        .withColumn("facing", explode(sequence(lit(0), paired_blocks - 1)))
        .withColumn("first_block", F.least("block", "facing"))
        .withColumn("second_block", greatest("block", "facing"))
        .select(*_TILE_MEMBER_COLUMNS, "keys", "lists")
    )


def _find_tile_edges(
    tile_members: DataFrame, profiles: DataFrame, min_collisions: int, least: Fraction
) -> DataFrame:
    """Find the edges (a, b) within each tile.

    Filter on keys first, so that shingle sets are shuffled only for candidates.
    """
    find_pairs = partial(
        _find_candidate_pairs, min_collisions=min_collisions, least=least
    )

    def prefilter(tile: pa.Table) -> pa.Table:
        return tile.select(_TILE_MEMBER_COLUMNS).take(np.union1d(*find_pairs(tile)))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, *find_pairs(tile), least)

    candidates = store(
        _group_by_tile(tile_members).applyInArrow(
            prefilter, tile_members.select(*_TILE_MEMBER_COLUMNS).schema
        )
    )
    with_profiles = skew_join(candidates, profiles, "doc_id", "inner")
    return _group_by_tile(with_profiles).applyInArrow(verify_pairs, "a long, b long")


def _group_by_tile(tile_members: DataFrame) -> GroupedData:
    # Range partitioning balances rows across tasks. Hash partitioning would cause skew by putting
    # several full tiles in the same partition.
    return tile_members.repartitionByRange(*_TILE_KEYS).groupBy(*_TILE_KEYS)


def _find_candidate_pairs(
    tile: pa.Table, min_collisions: int, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's candidate pairs.

    A pair is emitted only under the hub of its first shared posting list.
    """
    hub, first_block, second_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    block, home, similarity = (
        tile[name].to_numpy() for name in ("block", "home", "similarity")
    )
    keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(block == first_block)
    right = np.flatnonzero(block == second_block)
    collisions = keys[left, None] == keys[right]
    is_candidate = (collisions.sum(axis=2) >= min_collisions) & (
        home[left, None] != home[right]
    )
    # By the triangle inequality, linked documents have similar Jaccard distances to their hub.
    is_candidate &= (
        abs(similarity[left, None] - similarity[right]) <= float(1 - least) + 1e-9
    )
    size = tile["size"].to_numpy()
    shared = tile["shared"].to_numpy()
    max_overlap = np.minimum(shared[left, None], shared[right])
    is_candidate &= _meets_jaccard_threshold(
        max_overlap, size[left, None] + size[right], least
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate) if first_block == second_block else is_candidate
    )
    left, right = left[rows], right[columns]

    lists = tile["lists"].combine_chunks()
    coordinates, hubs = (field.to_numpy() for field in lists.flatten().flatten())
    indices = lists.value_parent_indices().to_numpy(), coordinates
    is_posted, is_under_hub = np.zeros((2, *keys.shape), bool)
    is_posted[indices], is_under_hub[indices] = True, hubs == hub
    shares_list = collisions[rows, columns] & is_posted[left] & is_posted[right]
    owned_by_hub = (
        shares_list.any(axis=1) & is_under_hub[left, shares_list.argmax(axis=1)]
    )
    return left[owned_by_hub], right[owned_by_hub]


def _build_spanning_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, least: Fraction
) -> pa.Table:
    """Verify candidate pairs on their full shingle sets, keeping edges that merge components."""
    shingle_sets = [row.values.to_numpy().view(np.uint64) for row in tile["shingles"]]
    ids, size, components = (
        tile[name].to_numpy().copy() for name in ("doc_id", "size", "home")
    )
    is_linked = _meets_jaccard_threshold(
        intersection_sizes(shingle_sets, left, right), size[left] + size[right], least
    )
    left, right = left[is_linked], right[is_linked]
    is_tree_edge = np.zeros(len(left), bool)
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        if components[a] != components[b]:
            is_tree_edge[i] = True
            components[components == components[b]] = components[a]
    return pa.table({"a": ids[left[is_tree_edge]], "b": ids[right[is_tree_edge]]})


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label connected components using union-find with path halving."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    labels = [
        pa.array(nodes, pa.int64())
        for nodes in (list(parents), list(map(find_root, parents)))
    ]
    yield pa.record_batch(labels, ["node", "component"])


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            _union_find, "node long, component long"
        )

    labels = store(connected_components(edges, label_in_single_task, _LAST_LINKS))
    min_ids = store(labels.groupBy("component").agg(F.min("node").alias("least")))
    node_components = skew_join(labels, min_ids, "component").select(
        col("node").alias("doc_id"), "least"
    )
    digest_components = store(
        nodes.join(node_components, "doc_id", "left").select(
            "low", "high", coalesce("least", "doc_id").alias("least")
        )
    )
    return skew_join(sketches.drop("keys"), digest_components, ["low", "high"]).select(
        "doc_id",
        "n_rows",
        "n_shingles",
        coalesce("least", "doc_id").alias("component_id"),
    )
