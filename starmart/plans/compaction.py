"""Compact the small files that repeated appends leave in a table."""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import DataFrame, Row

from starmart.functions.money import MONEY
from starmart.operators.constraints import ConstraintViolation
from starmart.warehouse.storage import MAX_ROWS_PER_FILE, Batch, StoredTable

# Each file is sorted by one task. This many fact rows use about 400 MB; many more would spill to disk.
_ROWS_PER_SORT = 1_500_000


def compact(table: StoredTable, rows_per_file: int = MAX_ROWS_PER_FILE) -> int:
    """Rewrite partitions that span several folders or many small files, and return the number of folders replaced.

    Each partition becomes one folder with at most ``rows_per_file`` rows per file, in the table's sort
    order; for sales, that is one order month sorted by order date. The result is published only if the
    row count, all money totals and a checksum of all values are unchanged. File size is also capped
    at what a task can sort in memory.
    """
    rows_per_file = min(rows_per_file, _ROWS_PER_SORT)
    fragmented_partitions = _find_fragmented_partitions(table, rows_per_file)
    if not fragmented_partitions:
        return 0
    source_batch = Batch(
        tuple(
            folder for folders in fragmented_partitions.values() for folder in folders
        )
    )
    source_df = table.read_batch(source_batch)
    checksum_before = _compute_checksum(source_df)
    num_partitions = max(ceil(checksum_before.row_count / rows_per_file), 1)
    # The sort order ends with the table's key, so a day too large for one file can be split.
    sort_columns = table.definition.sort_by or (table.definition.key,)
    compacted_batch = table.stage(
        source_df.repartitionByRange(num_partitions, *sort_columns), rows_per_file
    )
    checksum_after = _compute_checksum(table.read_batch(compacted_batch))
    if checksum_after != checksum_before:
        raise ConstraintViolation(
            f"{table.definition.name} was not compacted: {checksum_before} became {checksum_after}"
        )
    table.replace_partitions(compacted_batch, fragmented_partitions)
    return len(source_batch.folders)


def _find_fragmented_partitions(
    table: StoredTable, rows_per_file: int
) -> dict[int | None, list[str]]:
    """Return the folders of each partition that was written by several batches or has too many files.

    Up to twice the minimum file count is allowed, since compaction itself can produce that many.
    """
    df = table.read()
    partition_column = table.definition.partition
    file_counts = Counter(
        int(path.split("/")[-2].rpartition("=")[2]) if partition_column else None
        for path in df.inputFiles()
    )
    if max(file_counts.values(), default=0) <= 1:
        return {}
    row_counts = dict(
        df.selectExpr(f"int({partition_column or 'NULL'}) AS partition")
        .groupBy("partition")
        .count()
        .collect()
    )
    return {
        partition: folders
        for partition, folders in table.partitions().items()
        if len(folders) > 1
        or file_counts[partition]
        > 2 * ceil(row_counts.get(partition, 1) / rows_per_file)
    }


def _compute_checksum(df: DataFrame) -> Row:
    money_totals = (
        f"sum({name}) AS {name}" for name, dtype in df.dtypes if dtype == MONEY
    )
    return df.selectExpr(
        "count(*) AS row_count", *money_totals, "bit_xor(xxhash64(*)) AS checksum"
    ).first()
