"""Turn candidate buckets into verified links and connected components without materialising a row per pair.

Exact duplicates are first collapsed into one node. Nodes that share buckets are then grouped into blocks of
bounded size, and two blocks are paired into a tile only if some bucket contains nodes from both. A node's content
is therefore shuffled once per tile rather than per bucket or candidate, and a large cluster of near-duplicates
is spread over many tiles. Each tile emits only per-node link counts and a spanning forest of its links.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    mode,
    pmod,
    struct,
    xxhash64,
)

from fleetmeter.llm.components import connected_components, find_local_roots
from fleetmeter.llm.sparse_join import flag_possible_matches
from fleetmeter.llm.tasks import Batches, Columns, map_groups
from fleetmeter.workspace import working_table

BLOCK_ROWS = 512
BLOCK_BYTES = 2**21


class Tile(NamedTuple):
    """The nodes of a block pair (possibly a self-pair), sorted by `id`, with the row indices of each block."""

    nodes: pa.Table
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, batches: Batches) -> Self:
        nodes = pa.Table.from_batches(batches).sort_by("id")
        blocks = nodes["block"].to_numpy()
        return cls(
            nodes,
            np.flatnonzero(blocks == blocks.min()),
            np.flatnonzero(blocks == blocks.max()),
        )

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the distinct pairs selected by a left-by-right mask."""
        rows, columns = np.nonzero(
            np.triu(mask, 1) if self.left[0] == self.right[0] else mask
        )
        return self.left[rows], self.right[columns]


PairVerifier = Callable[[Tile], tuple[np.ndarray, np.ndarray]]


def group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per `id`, with the smallest id sharing its `digest` as `node` and the group size as `copies`.

    `sketches` has the columns `id`, `digest` (null if the item cannot be linked), the content's `fingerprint` and
    `bytes`, and any other content metadata. `rows` counts the rows that share an id; among those with a digest,
    the one with the largest fingerprint is used. Rows with a null id are never linked.
    """
    other_columns = [name for name in sketches.columns if name not in ("id", "digest")]
    sketch = struct(expr("if(id IS NULL, NULL, digest) AS digest"), *other_columns)
    selected_sketch = max_by(sketch, struct(isnotnull("digest"), "fingerprint"))
    deduplicated = sketches.groupBy("id").agg(
        selected_sketch.alias("sketch"), count("*").alias("rows")
    )
    items = working_table(deduplicated.select("id", "rows", "sketch.*"), "sketches")
    groups = (
        items.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(expr("min(id) node"), expr("count(*) copies"))
    )
    joined = items.join(
        working_table(groups.filter("copies > 1"), "copies"), "digest", "left"
    )
    singleton_defaults = {
        "node": coalesce("node", "id"),
        "copies": expr("coalesce(copies, 1)"),
    }
    return working_table(joined.withColumns(singleton_defaults), "members")


def select_representatives(members: DataFrame) -> DataFrame:
    """Return the representative member of each exact-duplicate group."""
    return members.filter("id = node AND digest IS NOT NULL")


def get_slice_id(num_slices: Column) -> Column:
    """Assign a node to one of `num_slices` equal hash ranges, so nearby nodes stay together across slice counts."""
    hash_fraction = pmod(xxhash64(lit("slice"), "id"), lit(2**52)) / 2**52
    return floor(hash_fraction * coalesce(num_slices, lit(1)))


def assign_tiles(assignments: DataFrame) -> DataFrame:
    """Derive the tile key (`first`, `second`) from a node's `block` and the `other` block it is paired with."""
    return assignments.withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    ).drop("other")


def link_classes(
    members: DataFrame,
    buckets: DataFrame,
    contents: DataFrame,
    verify: PairVerifier,
    block_rows: int,
    sketch_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each member's `id`, `n_links`, `class_id` (the smallest id in its component), `kept` and `rows` count.

    Representatives that share a `bucket` in `buckets` (`bucket`, `id`, `bytes`) are guaranteed to be compared in
    exactly one tile. `verify` receives their `sketch_columns` and their `contents` rows, joined on
    `id` and `fingerprint`, and returns the linked pairs. Exact duplicates count as linked to each other.
    """
    parts = _parts(buckets, block_rows)
    block_pairs = parts.join(parts.selectExpr("bucket", "block AS other"), "bucket")
    tile_links = _verify_block_pairs(
        block_pairs,
        members.select("id", "fingerprint", "copies", *sketch_columns),
        contents,
        verify,
    )
    roots = _compute_component_roots(tile_links)
    linked = (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    return members.join(working_table(linked, "classes"), "node", "left").selectExpr(
        "id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS class_id",
        "id <=> coalesce(root, node) AS kept",
        "rows",
    )


def span_classes(
    members: DataFrame,
    buckets: DataFrame,
    contents: DataFrame,
    verify: PairVerifier,
    block_rows: int,
) -> DataFrame:
    """Return the `link_classes` result without `n_links`, in linear time for large clusters of near-duplicates.

    Each block is first compared with itself and one hub block per bucket, which connects most of a cluster.
    The remaining tiles are then verified, skipping nodes that are already in the same large component.
    """
    nodes = members.select("id", "fingerprint", "copies")
    parts = _parts(buckets, block_rows)
    hubs = parts.groupBy("bucket").agg(
        expr("min((block, ids)) AS hub"), expr("count(*) AS blocks")
    )
    hubs = working_table(
        hubs.filter("blocks > 1").select("bucket", "hub.*", "blocks"), "hubs"
    )
    self_pairs = parts.selectExpr("block", "block AS other", "ids")
    roots = _compute_component_roots(
        _verify_block_pairs(
            self_pairs.union(_build_symmetric_block_pairs(parts, hubs)),
            nodes,
            contents,
            verify,
        )
    )

    pending_buckets = hubs.filter("blocks > 2")
    if not pending_buckets.isEmpty():
        block_pairs = _pair_blocks_across_components(
            buckets.join(pending_buckets, "bucket", "left_semi"), roots, block_rows
        )
        roots = _compute_component_roots(
            roots.union(
                _verify_block_pairs(block_pairs, nodes, contents, verify).select(
                    "node", "root"
                )
            )
        )
    return members.join(roots, "node", "left").selectExpr(
        "id",
        "coalesce(root, node) AS class_id",
        "id <=> coalesce(root, node) AS kept",
        "rows",
    )


def _parts(buckets: DataFrame, block_rows: int, *group_columns: str) -> DataFrame:
    """Return the `ids` per shared `bucket` and `block`. Nodes in a block have the same `group_columns` values."""
    # A node's anchor is the minimum id hash across all of its buckets, so neighbours usually get the same anchor.
    anchors = buckets.groupBy("bucket").agg(
        expr("min(xxhash64(id)) anchor"), expr("count(*) nodes")
    )
    shared_buckets = buckets.join(
        working_table(anchors.filter("nodes > 1").drop("nodes"), "anchors"), "bucket"
    )
    node_anchors = shared_buckets.groupBy("id", "bytes", *group_columns).agg(
        xxhash64(F.min("anchor"), *group_columns).alias("anchor"),
        expr("collect_list(bucket) buckets"),
    )
    node_anchors = working_table(node_anchors, "homes")

    num_slices = greatest(
        ceil(count("*") / block_rows), ceil(F.sum("bytes") / BLOCK_BYTES)
    )
    skewed_anchors = working_table(
        node_anchors.groupBy("anchor")
        .agg(num_slices.alias("slices"))
        .filter("slices > 1"),
        "crowds",
    )
    block = xxhash64("anchor", get_slice_id(col("slices"))).alias("block")
    assignments = node_anchors.join(skewed_anchors, "anchor", "left").select(
        "id", block, explode("buckets").alias("bucket"), *group_columns
    )
    return working_table(
        assignments.groupBy("bucket", "block", *group_columns).agg(
            collect_list("id").alias("ids")
        ),
        "parts",
    )


def _build_symmetric_block_pairs(
    left_parts: DataFrame, right_parts: DataFrame
) -> DataFrame:
    """Join `left_parts` to `right_parts` on `bucket` and emit each block pair in both directions."""
    pairs = left_parts.join(
        right_parts.selectExpr("bucket", "block AS other", "ids AS other_ids"), "bucket"
    )
    return pairs.selectExpr(
        "stack(2, block, other, ids, other, block, other_ids) AS (block, other, ids)"
    )


def _pair_blocks_across_components(
    buckets: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Give each large component (`clan`) its own blocks and pair them, except within a bucket's dominant component."""
    large_components = (
        roots.groupBy("root").count().filter(col("count") >= block_rows).select("root")
    )
    membership = roots.join(
        working_table(large_components, "clans"), "root"
    ).selectExpr("node AS id", "root AS clan")
    membership = working_table(
        membership.union(large_components.select("root", "root")), "kin"
    )
    parts = _parts(buckets.join(membership, "id", "left"), block_rows, "clan")
    dominant = working_table(
        parts.groupBy("bucket").agg(mode("clan").alias("greatest")), "greatest-clans"
    )
    return _build_symmetric_block_pairs(
        parts.join(dominant, "bucket").filter("(clan = greatest) IS NOT TRUE"), parts
    )


def _verify_block_pairs(
    block_pairs: DataFrame, nodes: DataFrame, contents: DataFrame, verify: PairVerifier
) -> DataFrame:
    """Verify the tiles defined by (`block`, `other`, `ids`) rows. Return `links` and `root` per tile and `node`."""
    grouped_pairs = block_pairs.filter("block != other OR size(ids) > 1").groupBy(
        "block", "other"
    )
    assignments = grouped_pairs.agg(
        expr("array_distinct(flatten(collect_set(ids))) ids")
    )
    assignments = working_table(
        assignments.selectExpr("explode(ids) AS id", "block", "other"), "seats"
    )
    candidates = (
        flag_possible_matches(contents, assignments, col("id"), "needed")
        .filter("needed")
        .drop("needed")
    )
    tiles = candidates.dropDuplicates(["id", "fingerprint"]).join(
        assign_tiles(assignments.join(nodes, "id")), ["id", "fingerprint"]
    )
    tile_links = map_groups(
        tiles,
        ["first", "second"],
        partial(_summarise_tile_links, verify),
        "node long, links long, root long",
    )
    return working_table(tile_links, "links")


def _compute_component_roots(forests: DataFrame) -> DataFrame:
    return connected_components(
        forests.filter("node != root").selectExpr("node AS high", "root AS low")
    )


def _summarise_tile_links(
    verify: PairVerifier, _: tuple, batches: Batches
) -> Iterator[Columns]:
    tile = Tile.of(batches)
    left, right = verify(tile)
    ids = tile.nodes["id"].to_numpy()
    copies = tile.nodes["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    linked = np.flatnonzero(link_counts)
    roots = find_local_roots(len(ids), left, right)
    yield {
        "node": ids[linked],
        "links": link_counts[linked].astype(np.int64),
        "root": ids[roots[linked]],
    }
