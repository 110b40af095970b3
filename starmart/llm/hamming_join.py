"""Hamming-distance self-join of 64-bit fingerprints using a segment-popcount embedding.

Each fingerprint is embedded as a 32-dimensional point whose coordinates are the popcounts of its
two-bit segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints. A range join on the
points therefore finds every close pair, and candidates are verified by exact Hamming distance.

Points within Manhattan distance r differ on at most r axes. The range join builds unit grids over
subsets of the axes, chosen so that such points share a cell in at least one grid, and sweeps each
cell in coordinate-sum order. Oversized cells are split into tiles of bounded size, and each task
emits a spanning forest of its matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Batches, rebatch_by_group
from starmart.llm.corpus import settle, working_tables
from starmart.llm.pigeonhole import pigeonhole_masks
from starmart.operators.joins import skew_join

_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555

# Counts are unary-encoded (00, 01 or 11), so the Manhattan distance between two points is the popcount of their XOR.
_POINT_SQL = (
    f"((fingerprint | shiftrightunsigned(fingerprint, 1)) & {_LOW_BITS_MASK})"
    f" | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_LOW_BITS_MASK}, 1)"
)

# Probability that two random segments have the same popcount, and the target maximum of unrelated points per cell.
_AXIS_COLLISION_PROBABILITY = 3 / 8
_TARGET_CELL_SIZE = 64


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) between ``fingerprint`` values that differ in at most ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs, regardless of ``tile_size``.
    """
    with working_tables(fingerprints.sparkSession) as materialize:
        distinct_fingerprints = materialize(
            fingerprints.select("fingerprint").distinct()
        )
        masks = pigeonhole_masks(
            _choose_block_count(distinct_fingerprints.count(), max_distance),
            max_distance,
            unit=2,
        )
        cell_ids_sql = ", ".join(
            f"xxhash64({grid_id}, point & {mask}L)"
            for grid_id, mask in enumerate(masks)
        )
        points = distinct_fingerprints.selectExpr(
            "fingerprint", f"{_POINT_SQL} AS point"
        )
        cells = points.selectExpr(
            "fingerprint", f"explode(array({cell_ids_sql})) AS cell"
        )
        part_counts = cells.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {tile_size}) AS parts")
        )
        tiles = _split_cells_into_tiles(
            cells, materialize(part_counts.filter("parts > 1"))
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", F.bit_count("fingerprint")
        )
        tile_points = sorted_tiles.selectExpr(
            "tile", "fingerprint", f"{_POINT_SQL} AS point"
        )
        return settle(
            tile_points.mapInArrow(
                partial(_build_spanning_forests, max_distance),
                "one bigint, other bigint",
            )
        )


def _choose_block_count(num_points: int, radius: int) -> int:
    """Return the smallest number of axis blocks that meets the target cell size, capped at ``_NUM_AXES``."""
    block_counts = range(radius + 2, _NUM_AXES)
    return next(
        (
            n
            for n in block_counts
            if num_points
            * _AXIS_COLLISION_PROBABILITY ** (_NUM_AXES * (n - radius) / n)
            <= _TARGET_CELL_SIZE
        ),
        _NUM_AXES,
    )


def _split_cells_into_tiles(cells: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Split oversized cells into parts by hash, with one tile per pair of parts. Other cells get one tile each."""
    replicated = skew_join(cells, oversized_cells, "cell", "left").selectExpr(
        "fingerprint",
        "cell",
        "parts",
        "pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS own",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS other",
    )
    tile_sql = "xxhash64(cell, least(own, other), greatest(own, other)) AS tile"
    return replicated.filter("parts IS NULL OR own != other").selectExpr(
        tile_sql, "fingerprint"
    )


def _build_spanning_forests(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(batches, ["tile"]):
        nodes, row_to_node = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(batch, radius):
            roots = _union_roots(roots, row_to_node[left], row_to_node[right])
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            [nodes[has_parent], nodes[roots][has_parent]], names=["one", "other"]
        )


def _find_close_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within Hamming distance ``radius``.

    Each row is compared with successive rows while they share its tile and their coordinate sums are in range.
    """
    tiles, points, fingerprints = (
        batch[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    coordinate_sums = np.bitwise_count(points).astype(np.int16)
    active_rows = np.arange(batch.num_rows)
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < batch.num_rows]
        next_rows = active_rows + offset
        in_range = (tiles[active_rows] == tiles[next_rows]) & (
            coordinate_sums[next_rows] - coordinate_sums[active_rows] <= radius
        )
        active_rows = active_rows[in_range]
        if not len(active_rows):
            return
        candidates = active_rows[
            np.bitwise_count(points[active_rows] ^ points[active_rows + offset])
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        yield matches, matches + offset


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given node pairs and return each node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
