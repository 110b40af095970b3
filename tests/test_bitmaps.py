"""Tests for the bitmap anti-join that excludes corrected facts without shuffling the stored fact table."""

from __future__ import annotations

import pytest

from starmart.operators.bitmaps import MAX_BLOCKS, exclude_ids
from starmart.plans.dimensions import refresh_dimensions
from starmart.warehouse.schema import PRODUCT, SALES
from tests.comparison import make_df, collect_sorted_rows


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_excludes_only_specified_ids_across_bigint_range(spark, max_blocks):
    excluded_ids = [-(2**63), -1, 0, 63, 4096, 2**63 - 1]
    retained_ids = [None, -4097, -2, 1, 62, 64, 127, 4095, 8192, 2**62]
    input_df = make_df(
        spark, "id bigint", *zip(excluded_ids + retained_ids + excluded_ids)
    )
    excluded_df = make_df(spark, "id bigint", *zip([*excluded_ids, 63, None]))
    assert collect_sorted_rows(
        exclude_ids(input_df, excluded_df, "id", max_blocks)
    ) == list(zip(retained_ids))
