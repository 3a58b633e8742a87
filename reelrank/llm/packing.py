"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-length chunks and a remainder.
Chunks are then assigned, longest first, to the tightest-fitting open bin, found with a segment tree
over remaining capacities (Ding et al., "Fewer truncations improve language modeling", 2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.functions.arrays import lengths_to_offsets, positions_in_runs
from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import aggregate
from reelrank.llm import corpus
from reelrank.llm.tokenizing import Encoder

PIECES_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, "
    "offset LONG"
)

ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    eos_id: int = 2,
    block_bytes: int = corpus.BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document chunk, positioned in a sequence of at most ``window`` tokens.

    A document has ``doc_tokens`` token ids: its full text followed by ``eos_id``. A chunk holds
    ``length`` of them from ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset``
    in its ``sequence_id``. Documents are hashed into shards of about ``block_bytes`` that are packed
    independently. If no ``doc_id`` is null, the result does not depend on input partitioning.

    Null or empty texts have only the EOS token. Rows are deduplicated by id, keeping the maximum
    text. Rows with a null id keep it and are sharded by text and partition so that duplicates do
    not skew one shard. Chunks of equal length are ordered by ``doc_id``.
    Other columns are ignored, and empty input gives empty output.
    """
    docs = corpus.deduplicate_by_id(
        docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    )
    n_shards = corpus.shard_count(docs, block_bytes)
    encoder_bc = corpus.broadcast(docs.sparkSession, Encoder(tokenizer_file))

    def pack_shard(shard: pa.Table) -> corpus.Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, counts = encoder_bc.value.encode(shard["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4")
        counts = counts + 1
        n_chunks = -(-counts // window)
        rows = np.repeat(np.arange(len(counts)), n_chunks)
        starts = positions_in_runs(n_chunks) * window
        lengths = np.minimum(counts[rows] - starts, window)
        bin_ids, offsets = best_fit_decreasing(lengths, window)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
            "doc_tokens": counts[rows],
            "sequence_id": bin_ids * n_shards + shard["shard"][0].as_py(),
            "offset": offsets,
        }

    shard_expr = hash_bucket(
        n_shards, "doc_id", "nvl2(doc_id, NULL, xxhash64(text, spark_partition_id()))"
    )
    return corpus.map_shards(
        docs.selectExpr("*", f"{shard_expr} AS shard"),
        n_shards,
        pack_shard,
        PIECES_SCHEMA,
    )


def padded_sequences(
    chunks: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, chunk ``offsets`` and binary token ``ids`` for each ``sequence_id``.

    Sequences are padded to ``window`` unless their length is a power of two, in which case they
    can be batched by length without padding.
    """
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    sequences = aggregate(
        chunks,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="array_sort(collect_list(struct(offset, ids)))",
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)"
    concatenated = "reduce(parts.ids, X'', (left, right) -> concat(left, right))"
    ids_expr = (
        f"concat({concatenated}, unhex(repeat('{pad_hex}', {pad_length}))) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS offsets", ids_expr
    )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks into bins of size ``window`` and return each chunk's bin id and offset."""
    open_bins, n_bins = CapacityTree(window), 0
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, capacity = open_bins.take_tightest(length) or (n_bins, window)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[chunk], offsets[chunk] = bin_id, window - capacity
        open_bins.put(bin_id, capacity - length)
    return bin_ids, offsets


class CapacityTree:
    """A segment tree of open bins with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity of any bin in its subtree, so a lookup takes
    O(log window) steps regardless of the number of open bins.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, bin_id: int, capacity: int) -> None:
        self._windows[capacity].append(bin_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``, if any, and return its id and remaining capacity."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._windows[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._windows[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
