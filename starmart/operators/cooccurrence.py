"""Exact co-occurrence counts for frequent item pairs, without generating pairs from the largest baskets.

A small basket produces at most ``block_size`` rows per item. Three techniques limit the cost of large ones:

* Support pruning: an item in fewer than ``min_support`` baskets can't be part of a frequent pair.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item defers its ``min_support - 1``
  largest baskets. A frequent pair is still generated from the smallest basket it shares, so only
  these candidate pairs are looked up in the deferred baskets. A single huge basket produces no pairs.
* Blocking: the remaining items of a large basket are split into blocks, which separate tasks compare.

Each item carries its deferred basket count, so the many pairs that can't reach
``min_support`` are pruned right after aggregation and never enter a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, skew_join
from starmart.runtime import spool


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, block_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a < item_b`` in at least ``min_support`` baskets, given distinct ``basket, item`` rows.

    ``support`` is the pair's basket count, and ``support_a`` and ``support_b`` are those of each item.
    Baskets with more than ``block_size`` items count as large; the value affects only performance.
    """
    item_support_df = (
        baskets.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    frequent_df = skew_join(baskets, item_support_df, "item", "left_semi")
    block_counts_df = frequent_df.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {block_size:d}) AS blocks")
    )
    sized_df = spool(lookup(frequent_df, block_counts_df, "basket", "blocks"))
    small_baskets = sized_df.filter("blocks = 1")
    large_baskets = sized_df.filter("blocks > 1")

    size_window = Window.partitionBy("item").orderBy(F.desc("blocks"), "basket")
    deferred_df = large_baskets.withColumn(
        "place", F.row_number().over(size_window)
    ).filter(F.col("place") < min_support)
    items_df = item_support_df.join(
        deferred_df.groupBy("item").agg(F.collect_list("basket").alias("aside")),
        "item",
        "left",
    )
    remaining_df = large_baskets.join(deferred_df, ["basket", "item"], "left_anti")

    deferred_counts_df = deferred_df.groupBy("item").agg(
        F.expr("int(count(*)) AS spare")
    )
    pairs_df = _generate_pairs_by_block(
        *(
            lookup(df, deferred_counts_df, "item", "spare")
            for df in (small_baskets, remaining_df)
        )
    )
    pair_counts_df = pairs_df.groupBy("item_a", "item_b", "spare").count()
    candidates_df = pair_counts_df.filter(f"count + spare >= {min_support:d}")
    for side in "ab":
        item_stats_df = items_df.selectExpr(
            f"item AS item_{side}",
            f"support AS support_{side}",
            f"coalesce(aside, array()) AS aside_{side}",
        )
        candidates_df = skew_join(candidates_df, item_stats_df, f"item_{side}")
    return _add_deferred_basket_counts(candidates_df, large_baskets).filter(
        F.col("support") >= min_support
    )


def _generate_pairs_by_block(
    small_baskets: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Generate one row per basket and pair from roughly block-sized item lists, keeping the smaller ``spare``."""
    items_agg = F.expr(
        "collect_list(struct(item, coalesce(spare, 0) AS spare)) AS items"
    )
    single_block_df = (
        small_baskets.groupBy("basket")
        .agg(items_agg)
        .selectExpr("items AS items_a", "items AS items_b")
    )
    blocks_df = large_baskets.groupBy(
        "basket", F.expr("pmod(xxhash64(item), blocks) AS block")
    ).agg(items_agg)
    block_pairs_df = (
        skew_join(
            blocks_df.selectExpr("basket", "block AS block_a", "items AS items_a"),
            blocks_df.selectExpr("basket", "block AS block_b", "items AS items_b"),
            "basket",
        )
        .repartition("basket", "block_a", "block_b")
        .select("items_a", "items_b")
    )
    return (
        single_block_df.unionByName(block_pairs_df)
        .selectExpr("inline(items_a) AS (item_a, spare_a)", "items_b")
        .selectExpr("item_a", "spare_a", "inline(items_b) AS (item_b, spare_b)")
        .filter("item_a < item_b")
        .selectExpr("item_a", "item_b", "least(spare_a, spare_b) AS spare")
    )


def _add_deferred_basket_counts(
    candidates_df: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets deferred by both items, or deferred by one and containing the other."""
    lookup_keys_sql = """concat(
        transform(array_except(aside_a, aside_b), b -> named_struct('basket', b, 'item', item_b)),
        transform(array_except(aside_b, aside_a), b -> named_struct('basket', b, 'item', item_a)))"""
    pair_cols = ("item_a", "item_b", "support_a", "support_b")
    lookup_keys_df = candidates_df.selectExpr(
        *pair_cols,
        "count + size(array_intersect(aside_a, aside_b)) AS certain",
        f"inline_outer({lookup_keys_sql})",
    )
    joined_df = skew_join(lookup_keys_df, large_baskets, ["basket", "item"], "left")
    return joined_df.groupBy(*pair_cols).agg(
        F.expr("max(certain) + count(blocks) AS support")
    )
