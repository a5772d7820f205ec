"""Hash-partition large numbers of small rows between stages that operate on Arrow batches.

Spark's per-row overhead would dominate the cost of those stages. Instead, rows are assigned by hash
to logical partitions (lanes), and a block's rows for each lane are shuffled as one serialized packet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isopleth.llm.kernels import arrays

Batches = Iterator[pa.RecordBatch]

PACKET_SCHEMA = "lane int, packet binary"

_BLOCK_BYTES = 2**24
_MIN_UNPACKED_BYTES = 2**22


@dataclass(frozen=True)
class LanePartitioner:
    """Partition rows with the given ``schema`` into ``count`` lanes by the hash column ``key``."""

    schema: pa.Schema
    key: str
    count: int

    def of(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the lane id of each row."""
        return block[self.key].to_numpy() % self.count

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Serialize rows into packets, assigning each row to a lane by its key."""
        return (self.address(block, self.of(block)) for block in blocks(batches))

    def address(self, block: pa.RecordBatch, lane_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize a block into one packet per lane, given the lane id of each row."""
        packed_keys = np.sort(lane_ids << 32 | np.arange(len(block)))
        block = (
            block.select(self.schema.names)
            .cast(self.schema)
            .take(packed_keys & 0xFFFFFFFF)
        )
        run_starts = np.flatnonzero(arrays.mark_run_starts(packed_keys >> 32))
        lane_batches = map(
            block.slice, run_starts, np.diff(run_starts, append=len(block))
        )
        packets = pa.array(
            [batch.serialize().to_pybytes() for batch in lane_batches], pa.binary()
        )
        return pa.record_batch(
            {
                "lane": (packed_keys[run_starts] >> 32).astype(np.int32),
                "packet": packets,
            }
        )

    def deliver(
        self, packets: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Shuffle packets and apply ``func`` to batches of their rows, never splitting a lane."""

        def deserialize_packets(batches: Batches) -> Batches:
            for lane_batch in arrays.rebatch_by_key(batches, "lane"):
                buffers = (packet.as_buffer() for packet in lane_batch["packet"])
                yield pa.concat_batches(
                    [pa.ipc.read_record_batch(buf, self.schema) for buf in buffers]
                )

        n_partitions = int(
            packets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            packets.repartitionById(n_partitions, "lane")
            .sortWithinPartitions("lane")
            .mapInArrow(
                lambda batches: func(
                    blocks(deserialize_packets(batches), _MIN_UNPACKED_BYTES)
                ),
                schema,
            )
        )


def blocks(batches: Iterable[pa.RecordBatch], size: int = _BLOCK_BYTES) -> Batches:
    """Concatenate batches until they reach ``size`` bytes. No batch is split and no block is empty."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            block = pa.concat_batches(buffered) if buffered[1:] else batch
            buffered = []
            buffered_bytes = 0
            yield block
    if buffered:
        yield pa.concat_batches(buffered)
