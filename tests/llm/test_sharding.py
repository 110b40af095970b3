from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm.sharding import (
    Shard,
    assign_shards,
    build_even_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows

NUM_KEYS = 20000


def count_shard_transitions(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    transitions_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key(F.col("id"), old_layout),
            shard_for_key(F.col("id"), new_layout),
        )
        .count()
    )
    return Counter({(old, new): count for old, new, count in transitions_df.collect()})


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moved_counts = {
        pair: count
        for pair, count in count_shard_transitions(
            spark, build_even_layout(8), build_even_layout(9)
        ).items()
        if pair[0] != pair[1]
    }
    assert set(moved_counts) == {(old, 8) for old in range(8)}
    assert sum(moved_counts.values()) == pytest.approx(NUM_KEYS / 9, rel=0.1)


@pytest.mark.parametrize("weight", [0, 3])
def test_reweighting_rebalances_proportionally_and_only_for_changed_subtrees(
    spark, weight
):
    layout = build_even_layout(12)
    reweighted_layout = [replace(layout[0], weight=weight), *layout[1:]]
    transitions = count_shard_transitions(spark, layout, reweighted_layout)
    for shard in reweighted_layout:
        key_count = sum(
            count for (_, new), count in transitions.items() if new == shard.number
        )
        assert key_count == pytest.approx(
            NUM_KEYS * shard.weight / (11 + weight), rel=0.1
        )
    for old, new in (pair for pair in transitions if pair[0] != pair[1]):
        subtree_size = next(size for size in (4, 2, 1) if old // size != new // size)
        assert (new if weight > 1 else old) < subtree_size


def test_slots_are_contiguous_deterministic_and_written_in_order(spark, tmp_path):
    rows = [
        *((n, "x" * n) for n in range(300)),
        *EDGE_CASE_ROWS,
        *((None, str(n)) for n in range(150)),
        (999, "y" * 10**6),
    ]
    docs_df = make_corpus(spark, rows).withColumns(
        {"shard": F.lit("old"), "bucket": F.lit("mine"), "offset": F.lit("mine")}
    )
    assigned_df, reassigned_df = (
        assign_shards(df, "doc_id", build_even_layout(8), ["text"])
        for df in (docs_df, docs_df.repartition(3))
    )
    result = assigned_df.collect()
    assert sort_rows(result) == sort_rows(reassigned_df.collect())
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(rows)
    assert {(row.bucket, row.offset, row["count"]) for row in result} == {
        ("mine", "mine", "extra")
    }
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, row_count in Counter(row.shard for row in result).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))


def test_empty_corpus_returns_no_rows(spark):
    assert (
        assign_shards(make_corpus(spark, []), "doc_id", build_even_layout(8)).collect()
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b"), Shard(0, "a", "c")]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), layout)
