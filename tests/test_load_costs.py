"""Test that a load shuffles only the data required for its batch."""

from __future__ import annotations

import re

import pytest

from starmart.operators.constraints import find_columns_with_duplicates
from starmart.plans.dimensions import refresh_dimensions
from starmart.warehouse.schema import CREDIT_CARD, CUSTOMER, SALES
from tests.comparison import make_df


def test_detects_duplicates_among_adjacent_negative_and_extreme_ids(spark):
    ids = [None, None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    df = make_df(
        spark,
        "once bigint, low bigint, high bigint",
        *zip(ids, ids, ids),
        (5, -1, 2**63 - 1),
    )
    assert find_columns_with_duplicates(df, ["once", "low", "high"]) == ["low", "high"]
