"""Idempotent appends: reruns and redeliveries do not create duplicate rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.operators.skew import broadcast_or_skew_join
from cupel.sources.table import Table, Version, repartition_for_write

# Compaction threshold. Every append adds a folder to each partition that it writes to.
MAX_FOLDERS_PER_PARTITION = 16


def append_new_records(
    table: Table, records: DataFrame, record_key: str, partition_by: str | None = None
) -> Version:
    """Append the records whose key is not in the table yet, creating the table if needed.

    Rows with the same key must be exact duplicates. They then share a partition, so the key
    lookup is pruned to the partitions and key range of `records`. Records are deduplicated
    against the table itself, so a duplicate is detected no matter how late it arrives.
    """
    with table.writing():
        if not table.exists():
            table.create(records.schema.toNullable(), partition_by)
        new_df = records.distinct()
        if not table.version().is_empty:
            new_df = new_df.join(
                _read_keys_in_range(table, records, record_key), record_key, "left_anti"
            )
        return table.append(
            repartition_for_write(new_df, partition_by) if partition_by else new_df
        )


def _read_keys_in_range(table: Table, records: DataFrame, record_key: str) -> DataFrame:
    version, key = table.version(), col(record_key)
    partition = col(version.partition_by) if version.partition_by else lit(None)
    # Collects only one row per affected partition.
    key_ranges = (
        records.groupBy(partition.cast("string")).agg(F.min(key), F.max(key)).collect()
    )
    if not key_ranges:
        return records.select(key).limit(0)
    partitions, min_keys, max_keys = zip(*key_ranges, strict=True)
    if version.partition_by:
        version = version.partitions(partitions)
    return (
        table.read(version)
        .select(key)
        .filter(key.between(min(min_keys), max(max_keys)))
    )


def append_new_groups(
    table: Table, rows: DataFrame, group_keys: Sequence[str]
) -> Version:
    """Append the groups, such as files or batches, that have no rows in the table yet.

    Appends are atomic, so any group already in the table is complete.
    """
    with table.writing():
        if not table.exists():
            return table.replace(rows)
        existing_keys = table.read().select(*group_keys).distinct()
        return table.append(
            broadcast_or_skew_join(rows, existing_keys, group_keys, "left_anti")
        )


def compact_closed_partitions(table: Table) -> None:
    """Compact the small files produced by repeated appends.

    The latest partition is assumed to still be receiving data and is skipped, so a daily
    partition is rewritten about once, after the next day starts.
    """
    version = table.version()
    by_partition = defaultdict(list)
    for folder in version.folders:
        by_partition[folder.rpartition("/")[0]].append(folder)
    if version.partition_by and version.folders:
        del by_partition[max(by_partition)]
    fragmented = [
        part for part in by_partition.values() if len(part) > MAX_FOLDERS_PER_PARTITION
    ]
    if fragmented:
        table.compact([folder for part in fragmented for folder in part])
