"""Bitmap filtering for sequential ids, using one bit per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import find_new_rows

# Each block covers 4,096 ids in 512 bytes, so this bounds the broadcast to about 32 MB.
MAX_BLOCKS = 65_536


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return the rows whose integer ``key`` isn't in ``excluded_df``, which is scanned twice.

    The ids are broadcast as a bitmap, so ``df`` isn't shuffled, regardless of row width. If the ids
    occupy more than ``max_blocks`` blocks, this falls back to an anti join with the same result.
    """
    block_sql = f"shiftright({key}, 12)"
    word_sql = f"int(shiftright({key}, 6) & 63)"
    bit_sql = f"shiftleft(1L, int({key} & 63))"
    ids_df = excluded_df.filter(f"{key} IS NOT NULL").selectExpr(
        f"{block_sql} AS _block", f"{word_sql} AS word", f"{bit_sql} AS bit"
    )
    if ids_df.select("_block").distinct().count() > max_blocks:
        return find_new_rows(df, excluded_df, key).select(*df.columns)
    bitmap_df = (
        ids_df.groupBy("_block", "word")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("_block")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr(
            "_block",
            "transform(sequence(0, 63), word -> try_element_at(words, word)) AS _words",
        )
    )
    joined_df = df.withColumn("_block", F.expr(block_sql)).join(
        F.broadcast(bitmap_df), "_block", "left"
    )
    return joined_df.filter(f"coalesce(_words[{word_sql}] & {bit_sql}, 0) = 0").select(
        *df.columns
    )
