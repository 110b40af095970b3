"""Test that ID range filters stay cheap to evaluate on rows that cannot be pruned."""

from __future__ import annotations

from starmart.operators.dedup import compute_id_ranges, filter_by_id_ranges
from tests.comparison import collect_sorted_rows


def test_uniformly_distributed_ids_are_covered_by_few_ranges(spark):
    batch_df = spark.range(0, 300_000, 3)
    ranges = compute_id_ranges(batch_df, "id")["id"]
    assert len(ranges) <= 8
    assert filter_by_id_ranges(batch_df, "id", ranges).count() == 100_000


def test_many_outlier_ids_each_get_an_exact_range(spark):
    outlier_ids = [100_000 - int(1000 * 1.1**n) for n in range(40)]
    stored_df = spark.range(101_000)
    batch_df = stored_df.filter(
        stored_df.id.isin(outlier_ids) | stored_df.id.between(100_000, 100_100)
    )
    assert collect_sorted_rows(
        filter_by_id_ranges(stored_df, "id", compute_id_ranges(batch_df, "id")["id"])
    ) == collect_sorted_rows(batch_df)
