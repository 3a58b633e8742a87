"""Shuffle large numbers of small records, such as one per word, as compressed packets.

Shuffling a Spark row costs about 30 bytes and a microsecond. A packet batches all of a block's
records for one shard, which makes the per-record overhead negligible.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.functions.arrays import lengths_to_offsets
from reelrank.llm.corpus import Columns, map_shards, make_table_builder
from reelrank.llm.hashing import mix, sorted_runs

PACKETS_SCHEMA = "shard INT, size LONG, payload BINARY"

# Records sent through a relay have their destination shard appended.
ADDRESS_DTYPE = np.dtype("<i4")

# Vector elements per row during aggregation, and the number of vectors that one task sums.
SLICE_LENGTH, FAN_IN = 16_384, 1024


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with a fixed ``layout`` to ``shards`` tasks.

    With very many shards, a block would have only a record or two for each. Each task therefore
    splits its records into at most ``fan_out`` packets, and relay stages split those further.
    """

    layout: np.dtype
    shards: int
    fan_out: int = 8192

    def pack(self, targets: np.ndarray, *columns: np.ndarray) -> Columns:
        """Serialize the columns into packets, routing each record to its shard in ``targets``."""
        records = np.empty(len(targets), self.layout)
        for name, column in zip(self.layout.names, columns, strict=True):
            records[name] = column
        matrix = records.view(np.uint8).reshape(-1, self.layout.itemsize)
        return _encode_packets(matrix, targets, self._reaches[0])

    def relayed(self, packets: DataFrame) -> DataFrame:
        """Run the relay stages so that each packet holds only records for its own ``shard``."""
        for shards_per_packet in self._reaches[1:]:
            packets = map_shards(
                packets,
                self.shards,
                partial(self._relay, shards_per_packet),
                PACKETS_SCHEMA,
            )
        return packets

    def unpack(self, packets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Deserialize fully relayed packets into one array per column."""
        records = (
            _decode_packets(packets, self.layout.itemsize).ravel().view(self.layout)
        )
        return [records[name] for name in self.layout.names]

    def receive(
        self, packets: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Route packets to their shards and apply ``func`` to each shard's unpacked columns."""
        return map_shards(
            self.relayed(packets),
            self.shards,
            lambda shard: func(*self.unpack(shard)),
            schema,
        )

    @property
    def _reaches(self) -> list[int]:
        """The number of consecutive shards that a packet covers at each hop."""
        n_hops = max(1, ceil(log(self.shards, self.fan_out)))
        base = ceil(self.shards ** (1 / n_hops))
        return [base**hop for hop in reversed(range(n_hops))]

    def _relay(self, shards_per_packet: int, packets: pa.Table) -> Columns:
        matrix = _decode_packets(packets, self.layout.itemsize + ADDRESS_DTYPE.itemsize)
        return _encode_packets(
            matrix[:, : -ADDRESS_DTYPE.itemsize],
            _read_addresses(matrix),
            shards_per_packet,
        )


def _encode_packets(
    matrix: np.ndarray, targets: np.ndarray, shards_per_packet: int
) -> Columns:
    """Group records into compressed packets, transposing their bytes for better compression."""
    if shards_per_packet > 1:
        addresses = (
            targets.astype(ADDRESS_DTYPE)
            .view(np.uint8)
            .reshape(-1, ADDRESS_DTYPE.itemsize)
        )
        matrix = np.hstack([matrix, addresses])
    matrix = np.ascontiguousarray(matrix)
    order, lengths = sorted_runs((targets // shards_per_packet).astype(np.uint64) << 32)
    shards, payloads = [], []
    for start, end in pairwise(lengths_to_offsets(lengths)):
        records = matrix.take(order[start:end], axis=0)
        payloads.append(pa.compress(records.T.tobytes(), "zstd", asbytes=True))
        shards.append(
            _choose_relay_shard(records)
            if shards_per_packet > 1
            else targets[order[start]]
        )
    return {"shard": shards, "size": lengths * matrix.shape[1], "payload": payloads}


def _choose_relay_shard(records: np.ndarray) -> int:
    """Pick one of the records' shards pseudorandomly, ignoring record order so retries agree."""
    return np.sort(_read_addresses(records))[
        mix(records.sum(axis=0)).sum() % len(records)
    ]


def _read_addresses(records: np.ndarray) -> np.ndarray:
    return records[:, -ADDRESS_DTYPE.itemsize :].ravel().view(ADDRESS_DTYPE)


def _decode_packets(packets: pa.Table | pa.RecordBatch, record_size: int) -> np.ndarray:
    counts = np.asarray(packets["size"]) // record_size
    matrix = np.empty((counts.sum(), record_size), np.uint8)
    for (start, end), payload in zip(
        pairwise(lengths_to_offsets(counts)), packets["payload"]
    ):
        content = pa.decompress(
            payload.as_buffer(), (end - start) * record_size, "zstd", asbytes=True
        )
        matrix[start:end] = np.frombuffer(content, np.uint8).reshape(record_size, -1).T
    return matrix


def sum_over_tasks(
    rows: DataFrame,
    count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``count`` to each partition and sum the vectors by tree aggregation on the executors."""
    schema = "slice LONG, numbers BINARY"
    build_table = make_table_builder(schema)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = count(batches).astype(np.float64)
        starts = range(0, length, SLICE_LENGTH)
        slices = [vector[start : start + SLICE_LENGTH].tobytes() for start in starts]
        yield from build_table({"slice": list(starts), "numbers": slices}).to_batches()

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_buffer()) for values in slices["numbers"])
        return slices[:1].set_column(1, "numbers", pa.array([total.tobytes()]))

    sums = rows.mapInArrow(compute_slices, schema).selectExpr(
        "*", "spark_partition_id() AS part"
    )
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > 1:
        sums = sums.selectExpr("slice", "numbers", f"part DIV {FAN_IN} AS part")
        sums = sums.groupBy("slice", "part").applyInArrow(
            sum_slices, f"{schema}, part LONG"
        )
        n_partitions = -(-n_partitions // FAN_IN)
    total = np.zeros(length)
    for start, values, _ in sums.collect():
        total[start : start + SLICE_LENGTH] += np.frombuffer(values)
    return total
