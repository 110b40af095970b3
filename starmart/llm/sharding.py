"""Sharding by weighted rendezvous hashing over regions, racks and shards (after CRUSH, Weil et al., 2006).

A key descends the tree from the root. At each level every child scores ``ln(u) / weight``, where ``u``
is a hash of the key and the child's name, and the highest score wins. A child is therefore selected in
proportion to its weight, the sum of its shards' weights, and its score is independent of its siblings.
When a weight changes, keys move only into or out of the subtrees whose weights changed with it.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import unique_column_name

_LEVELS = ("region", "rack", "number")

# Total number of hash buckets used to number slots across all shards. Bounds the size of the offsets table.
_SLOT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack names only need to be unique within a region. Weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_even_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves rows to that region's other shards.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null keys are assigned like any other key."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), child["name"], key.cast("string")), 12
            )
            + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / child["weight"]).alias("draw"),
            child["below"].alias("below"),
        )

    tree_schema = "int"
    for _ in _LEVELS:
        tree_schema = (
            f"array<struct<name: string, weight: double, below: {tree_schema}>>"
        )
    node = F.from_json(
        F.lit(json.dumps(_build_subtree([shard for shard in layout if shard.weight]))),
        tree_schema,
    )
    for _ in _LEVELS:
        node = F.array_max(F.transform(node, score_child))["below"]
    return node


def assign_shards(
    df: DataFrame,
    key: str,
    layout: Sequence[Shard],
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position in the shard), replacing any columns with those names.

    Slots are consecutive from 0, in a pseudo-random order that doesn't depend on partitioning.
    Rows with the same key, including null, share a shard; the ``tie_break`` columns order them and
    distribute them across tasks. Duplicate rows get separate slots, and empty input gives empty output.
    """
    bucket_col = unique_column_name(df, "bucket")
    offset_col = unique_column_name(df, "offset")
    sort_hash = F.xxhash64(F.lit(seed), key, *tie_break)
    bucketed = df.withColumns(
        {
            "shard": shard_for_key(F.col(key), layout, seed),
            bucket_col: F.pmod(sort_hash, max(_SLOT_BUCKETS // len(layout), 1)),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    bucket_counts = bucketed.groupBy("shard", bucket_col).count()
    offsets = bucket_counts.select(
        "shard", bucket_col, (running_count - F.col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(sort_hash, key, *tie_break)
    )
    assigned = bucketed.join(F.broadcast(offsets), ["shard", bucket_col]).withColumn(
        "slot", F.col(offset_col) + row_number - 1
    )
    return assigned.drop(bucket_col, offset_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_subtree(shards: Sequence[Shard], path: tuple = ()) -> list[dict] | int:
    if len(path) == len(_LEVELS):
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[(*path, getattr(shard, _LEVELS[len(path)]))].append(shard)
    return [
        {
            "name": json.dumps(child_path),
            "weight": math.fsum(shard.weight for shard in child_shards),
            "below": _build_subtree(child_shards, child_path),
        }
        for child_path, child_shards in children.items()
    ]
