"""Shuffle integer records to tasks by id, packing thousands of records into each Spark row.

If every sender wrote one row per task, the row count would grow quadratically with the input and
each row would hold only a few values. Each sender therefore writes to at most `fan_out` task
groups. With more tasks than that, the shuffle takes multiple hops: relay tasks merge each group's
rows and repartition them into smaller groups.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from cupel.llm.words import run_start_mask, stable_lexsort

FAN_OUT = 256
PACKED_ROW_SCHEMA = "task int, packed binary"

Columns = Sequence[np.ndarray]


def by_destination(columns: Columns) -> Columns:
    """Stable-sort the records by the first column, their destination task."""
    order = stable_lexsort(columns[0])
    return [column[order] for column in columns]


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle. The first column of each record is its destination, in [0, `tasks`)."""

    tasks: int
    fan_out: int = FAN_OUT

    @property
    def spans(self) -> list[int]:
        """The number of tasks per group at each hop. The last entry is always 1."""
        num_hops = next(n for n in range(1, 64) if self.fan_out**n >= self.tasks)
        branching_factor = min(math.ceil(self.tasks ** (1 / num_hops)), self.fan_out)
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    def dealt(self, columns: Columns, sender_id: int) -> pa.RecordBatch:
        """Partition and pack a sender's records into `PACKED_ROW_SCHEMA` rows.

        `columns` must already be sorted by destination.
        """
        return _partition_and_pack(columns, sender_id, self.spans[0])

    def delivered(
        self, df: DataFrame, merge: Callable[[Columns], Columns] = by_destination
    ) -> GroupedData:
        """Shuffle the packed rows from `dealt` to their destinations and group them by task.

        At each relay, `merge` sorts the records by destination and may combine duplicates.
        """
        for span, next_span in pairwise(self.spans):
            num_relays = math.ceil(self.tasks / span) * span
            df = _group_by_task(df, num_relays).applyInArrow(
                _make_relay(merge, next_span), PACKED_ROW_SCHEMA
            )
        return self.beside(df)

    def beside(self, df: DataFrame) -> GroupedData:
        """Group any DataFrame by its `task` column, co-partitioned with the output of `delivered`."""
        return _group_by_task(df, self.tasks)


def received(table: pa.Table) -> np.ndarray:
    """Unpack one or more packed rows and concatenate their columns."""
    return np.concatenate(
        [unpack(packed.as_py()) for packed in table["packed"]], axis=1
    )


def pack(columns: Columns) -> bytes:
    """Serialize equal-length integer columns, compressing each byte plane separately.

    Non-decreasing columns are delta-encoded. Other columns are stored as offsets from their
    minimum (frame-of-reference encoding).
    """
    header = [len(columns), len(columns[0])]
    planes = []
    for column in columns:
        min_value = int(column.min()) if len(column) else 0
        is_sorted = bool((column[1:] >= column[:-1]).all())
        values = np.subtract(column, min_value, dtype="<i8")
        if is_sorted:
            np.subtract(column[1:], column[:-1], out=values[1:])
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [min_value, is_sorted, byte_width]
        planes += [
            values.view(np.uint8)[plane::8].copy() for plane in range(byte_width)
        ]
    # Flush after each plane so it gets its own block, and therefore its own entropy coding table.
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for plane in (np.array(header, "<i8").view(np.uint8), *planes):
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the columns written by `pack`."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    num_columns, num_rows = np.frombuffer(payload, "<i8", 2).tolist()
    header = np.frombuffer(payload, "<i8", 2 + 3 * num_columns)
    planes = np.frombuffer(payload, np.uint8)[header.nbytes :]
    columns = np.zeros((num_columns, num_rows), "<i8")
    for column, (min_value, is_sorted, byte_width) in zip(
        columns, header[2:].reshape(-1, 3), strict=True
    ):
        for plane in range(byte_width):
            column.view(np.uint8)[plane::8], planes = (
                planes[:num_rows],
                planes[num_rows:],
            )
        if is_sorted and byte_width:
            np.cumsum(column, out=column)
        column += min_value
    return columns


def _partition_and_pack(columns: Columns, sender_id: int, span: int) -> pa.RecordBatch:
    group_ids = columns[0] // span
    starts = np.flatnonzero(run_start_mask(group_ids))
    packed = [
        pack([c[start:end] for c in columns])
        for start, end in pairwise([*starts, len(group_ids)])
    ]
    task_ids = (group_ids[starts] * span + sender_id % span).astype(np.int32)
    return pa.record_batch({"task": task_ids, "packed": pa.array(packed, pa.binary())})


def _make_relay(
    merge: Callable[[Columns], Columns], span: int
) -> Callable[[pa.Table], pa.Table]:
    def merge_and_forward(table: pa.Table) -> pa.Table:
        return pa.table(
            _partition_and_pack(merge(received(table)), table["task"][0].as_py(), span)
        )

    return merge_and_forward


def _group_by_task(df: DataFrame, num_tasks: int) -> GroupedData:
    return df.repartitionById(max(num_tasks, 1), col("task")).groupBy("task")
