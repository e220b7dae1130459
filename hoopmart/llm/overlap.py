"""Link sets within each block by exact Jaccard similarity, using incidence matrix products.

Each block is partitioned into stripes of bounded size, and a task computes a tile: the product of
two stripes. Candidate pairs are never shuffled. Instead, a tile emits one row per set, pointing to
a set in the same connected component.

Each stripe is first multiplied with itself and with the block's pivot. Sets connected to the pivot
already share a component, so only tiles that contain an unresolved set are still needed. No edge
between two components is missed, and the cost of a block is its size times the number of
unresolved stripes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    iter_group_batches,
)
from hoopmart.llm.corpus import map_batches
from hoopmart.operators.components import connected_components
from hoopmart.operators.joins import join_dimension
from hoopmart.workspace import Materializer

STRIPE_ENTRIES_CONFIG_KEY = "spark.hoopmart.llm.stripeEntries"
DEFAULT_STRIPE_ENTRIES = 2**18

# Fixed overhead added to each set's entry count, so the number of sets per stripe is bounded too.
_ENTRIES_PER_SET = 512

# Dense multiplication is cheaper for columns shared by at least 1 in this many of a tile's pairs.
_DENSE_THRESHOLD = 1024
_DENSE_COLUMNS = 8192

_LINKS_PER_TASK = 500_000

# Row and column indices of an incidence matrix's nonzero entries (COO format).
Entries = tuple[np.ndarray, np.ndarray]


def link_similar_sets(
    stage: Materializer, sets: DataFrame, percent: int, count: bool = False
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connectivity as each block's similar pairs.

    ``sets`` is a materialized table of ``node``, its distinct ``items`` and the ``blocks`` it
    belongs to. Two sets are similar if their intersection is at least ``percent`` of their union.

    With ``count``, each set also needs a ``weight``, and a node's ``links`` values sum to the total
    weight of the sets similar to it. No tiles can be pruned in that mode.
    """
    stripe_entries = int(
        sets.sparkSession.conf.get(
            STRIPE_ENTRIES_CONFIG_KEY, str(DEFAULT_STRIPE_ENTRIES)
        )
    )

    def count_stripes(predicate: str) -> Column:
        return F.expr(
            f"ceil(sum(IF({predicate}, size(items) + {_ENTRIES_PER_SET}, 0)) / {stripe_entries})"
        )

    members = sets.withColumn("block", F.explode("blocks")).drop(
        *([] if count else ["blocks"])
    )
    stripe_counts = members.groupBy("block").agg(
        count_stripes("true").alias("n"), F.min("node").alias("pivot")
    )
    large_blocks = stage(stripe_counts.filter("n > 1"))
    stripe_ids_sql = "IF(node <=> pivot, sequence(0L, n - 1), array(pmod(xxhash64(node), coalesce(n, 1))))"
    with_block_stats = join_dimension(members, large_blocks, ["block"], optional=True)
    diagonal = with_block_stats.selectExpr(
        "*", f"explode({stripe_ids_sql}) stripe"
    ).selectExpr("*", "stripe AS other")
    diagonal_edges = stage(
        _multiply_tiles(
            diagonal.filter("n IS NULL") if count else diagonal, percent, count
        )
    )
    if large_blocks.isEmpty():
        return diagonal_edges

    pivot_edges = join_dimension(diagonal_edges, large_blocks, ["block"]).filter(
        "neighbour = pivot"
    )
    resolved = pivot_edges.selectExpr("block", "node", "true AS settled").distinct()
    large_block_members = join_dimension(members, large_blocks, ["block"]).join(
        resolved, ["block", "node"], "left"
    )
    large_block_members = stage(large_block_members.fillna({"settled": False}))
    stripe_counts = large_block_members.groupBy("block").agg(
        count_stripes("NOT settled").alias("open"),
        count_stripes("settled").alias("closed"),
    )
    tiles = join_dimension(
        large_block_members, stripe_counts.filter("open > 0"), ["block"]
    ).selectExpr(
        "*",
        "IF(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS stripe",
        "explode(sequence(0L, IF(settled, open, open + closed) - 1)) AS other",
    )
    return diagonal_edges.unionByName(stage(_multiply_tiles(tiles, percent, count)))


def find_components(
    edges: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, contracting local subgraphs every pass."""

    def contract_partitions(ranked_edges: DataFrame, count: int) -> DataFrame:
        partitioned = ranked_edges.repartition(-(-count // links_per_task))
        return map_batches(
            partitioned, _contract_edges, "node long, rank long, leader long"
        )

    return connected_components(edges, contract_partitions)


def count_overlaps(left: Entries, right: Entries, shape: tuple[int, int]) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix product ``left @ right.T``."""
    (left_rows, left_items), (right_rows, right_items) = left, right
    items, columns = np.unique(
        np.concatenate([left_items, right_items]), return_inverse=True
    )
    left_columns = columns[: len(left_rows)]
    right_columns = columns[len(left_rows) :]
    right_counts = np.bincount(right_columns, minlength=len(items))
    pair_counts = np.bincount(left_columns, minlength=len(items)) * right_counts
    is_dense = pair_counts * _DENSE_THRESHOLD >= shape[0] * shape[1]

    product = np.zeros(shape, np.int64)
    is_sparse_entry = (~is_dense & (pair_counts > 0))[left_columns]
    if is_sparse_entry.any():
        match_counts = right_counts[left_columns[is_sparse_entry]]
        match_indices = concat_ranges(
            lengths_to_offsets(right_counts)[left_columns[is_sparse_entry]],
            match_counts,
        )
        flat_indices = np.repeat(left_rows[is_sparse_entry] * shape[1], match_counts)
        flat_indices += right_rows[np.argsort(right_columns)][match_indices]
        product += np.bincount(flat_indices, minlength=product.size).reshape(shape)

    n_dense = np.count_nonzero(is_dense)
    panel_ids, panel_offsets = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_COLUMNS
    )

    def build_panel(
        panel_id: int, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, min(n_dense, _DENSE_COLUMNS)), np.float32)
        in_panel = panel_ids[columns] == panel_id
        matrix[rows[in_panel], panel_offsets[columns[in_panel]]] = 1
        return matrix

    for panel_id in range(-(-n_dense // _DENSE_COLUMNS)):
        left_panel = build_panel(panel_id, left_rows, left_columns, shape[0])
        right_panel = build_panel(panel_id, right_rows, right_columns, shape[1])
        product += (left_panel @ right_panel.T).astype(np.int64)
    return product


def label_local_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``count - 1`` with the smallest node index in their connected component."""
    labels = np.arange(count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _multiply_tiles(members: DataFrame, percent: int, count: bool) -> DataFrame:
    """Repartition sets by their (``stripe``, ``other``) tile and compute each tile's edges."""
    tiles = members.selectExpr(
        "block",
        "least(stripe, other) AS low",
        "greatest(stripe, other) AS high",
        "stripe <= other AS is_left",
        "stripe >= other AS is_right",
        "node",
        "items",
        *(["weight", "filter(blocks, b -> b < block) AS earlier"] if count else []),
    )
    tile_keys = ["block", "low", "high"]
    return map_batches(
        tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "node"),
        partial(_link_tiles, tile=tile_keys, percent=percent, count=count),
        "block long, node long, neighbour long, links long",
    )


def _link_tiles(
    batches: Batches, tile: list[str], percent: int, count: bool
) -> Iterator[Sequence]:
    for batch, tile_offsets in iter_group_batches(batches, tile):
        nodes = batch["node"].to_numpy()
        items = _IncidenceMatrix(batch["items"])
        side_masks = [
            batch[side].to_numpy(zero_copy_only=False)
            for side in ("is_left", "is_right")
        ]
        neighbours = nodes.copy()
        link_weights = np.zeros(len(batch), np.int64)
        if count:
            weights = batch["weight"].to_numpy()
            earlier_blocks = _IncidenceMatrix(batch["earlier"])
        for start, end in pairwise(tile_offsets):
            left, right = (
                start + np.flatnonzero(mask[start:end]) for mask in side_masks
            )
            if not (len(left) and len(right)):
                continue
            # The overlap needed to meet the Jaccard threshold depends only on the two set sizes.
            scaled_min_overlap = percent * np.add.outer(
                items.sizes[left], items.sizes[right]
            )
            is_match = (100 + percent) * items.product(
                left, right
            ) >= scaled_min_overlap
            left_matches, right_matches = np.nonzero(is_match)
            labels = label_local_components(
                end - start, left[left_matches] - start, right[right_matches] - start
            )
            neighbours[start:end] = nodes[start + labels]
            if count:
                # Count a pair only in the first block it shares, to avoid double counting.
                is_match &= (
                    earlier_blocks.product(left, right) == 0
                ) & np.not_equal.outer(left, right)
                link_weights[left], link_weights[right] = (
                    is_match @ weights[right],
                    weights[left] @ is_match,
                )
        yield batch["block"], nodes, neighbours, link_weights


class _IncidenceMatrix:
    """Sparse matrix view of an Arrow list column, with one row per list."""

    def __init__(self, lists: pa.ListArray) -> None:
        self._items = lists.values.to_numpy()
        self._borders = lists.offsets.to_numpy()
        self.sizes = np.diff(self._borders).astype(np.int64)

    def product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return count_overlaps(
            self._entries(left), self._entries(right), (len(left), len(right))
        )

    def _entries(self, rows: np.ndarray) -> Entries:
        sizes = self.sizes[rows]
        return (
            np.arange(len(rows)).repeat(sizes),
            self._items[concat_ranges(self._borders[rows], sizes)],
        )


def _contract_edges(batches: Batches) -> Iterator[Sequence]:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = np.concatenate([edges["node"], edges["neighbour"]])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    ranks = np.concatenate([edges["node_rank"], edges["neighbour_rank"]])[first_indices]
    rank_order = np.argsort(ranks)
    leaders = rank_order[
        label_local_components(
            len(nodes), *np.argsort(rank_order)[inverse].reshape(2, -1)
        )
    ]
    yield nodes[rank_order], ranks[leaders], nodes[leaders]
