"""Bit masks for Hamming distance search: similar fingerprints are equal under at least one mask."""

from __future__ import annotations

from itertools import combinations, pairwise


def pigeonhole_masks(num_blocks: int, radius: int, unit: int = 1) -> list[int]:
    """Return one signed 64-bit mask for each way of excluding ``radius`` of the ``num_blocks`` blocks.

    Each block's width is a multiple of ``unit`` bits. Two values that differ in at most ``radius`` units
    differ in at most that many blocks, so they are equal under at least one mask. More blocks make
    each mask wider and therefore more selective, at the cost of more masks.
    """
    num_units = 64 // unit
    if not 0 <= radius < num_blocks <= num_units:
        raise ValueError(
            f"Need 0 <= radius < blocks <= {num_units}, but got radius {radius} and {num_blocks} blocks."
        )
    boundaries = [num_units * i // num_blocks * unit for i in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    unsigned_masks = (
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    )
    return [mask - (1 << 64) if mask >> 63 else mask for mask in unsigned_masks]
