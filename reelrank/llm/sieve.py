"""Prefilter that drops word windows occurring only once in a corpus, which is most of them.

Windows are compared by short fingerprints. Hash collisions cause a few false positives but no
false negatives, so an exact algorithm run on the remaining windows is still exact.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.functions.arrays import positions_in_runs
from reelrank.llm.corpus import Columns, map_blocks
from reelrank.llm.hashing import is_repeated, mix, shard_of, sorted_runs
from reelrank.llm.parcels import PACKETS_SCHEMA, ShuffleRouter
from reelrank.llm.spans import SPANS_TYPE, span_column

# Maps a batch of texts to each window's row index, position within the row, and fingerprint.
WindowHasher = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray, np.ndarray]]

POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<u4")])
WINDOW_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("mark", "<u4")])

# Sentinel ``mark`` value for a window that has already occurred twice in its block.
KNOWN_REPEAT = 0


def repeated_windows(
    docs: DataFrame, hash_windows: WindowHasher, num_shards: int, block_bytes: int
) -> DataFrame:
    """Return ``spans`` of candidate duplicate window positions for each ``doc_id`` that has any."""
    router = ShuffleRouter(WINDOW_DTYPE, num_shards)

    def partition_windows(block: pa.Table) -> Columns:
        row_indices, positions, hashes = hash_windows(block["text"])
        doc_ids = block["doc_id"].to_numpy()[row_indices]
        shard_ids = shard_of(hashes, num_shards)
        fingerprints = hashes.astype(np.uint32)
        # To limit skew, send at most two occurrences per block to a window's shard and partition
        # the rest by document.
        order, run_lengths = sorted_runs(hashes)
        excess_indices = order[positions_in_runs(run_lengths) >= 2]
        shard_ids[excess_indices], fingerprints[excess_indices] = (
            shard_of(mix(doc_ids[excess_indices]), num_shards),
            KNOWN_REPEAT,
        )
        return router.pack(shard_ids, doc_ids, positions, fingerprints)

    def filter_candidates(
        doc_ids: np.ndarray, positions: np.ndarray, fingerprints: np.ndarray
    ) -> Columns:
        is_candidate = is_repeated(fingerprints.astype(np.uint64) << 32) | (
            fingerprints == KNOWN_REPEAT
        )
        return route_to_documents(
            doc_ids[is_candidate], positions[is_candidate], num_shards
        )

    # A window's target shard depends on its block, so sort to get the same blocks on task retry.
    packets = map_blocks(
        docs.sortWithinPartitions("doc_id"),
        partition_windows,
        PACKETS_SCHEMA,
        block_bytes,
    )
    return spans_by_document(
        router.receive(packets, filter_candidates, PACKETS_SCHEMA), num_shards
    )


def route_to_documents(
    doc_ids: np.ndarray, positions: np.ndarray, num_shards: int
) -> Columns:
    """Pack positions into shuffle packets partitioned by document id."""
    return ShuffleRouter(POSITION_DTYPE, num_shards).pack(
        shard_of(mix(doc_ids), num_shards), doc_ids, positions
    )


def spans_by_document(packets: DataFrame, num_shards: int, width: int = 1) -> DataFrame:
    """Merge the ranges ``[position, position + width)`` into ``spans`` for each ``doc_id``."""

    def build_spans(doc_ids: np.ndarray, positions: np.ndarray) -> Columns:
        row_indices, unique_doc_ids = pd.factorize(doc_ids)
        spans = span_column(
            row_indices, positions, positions + width, len(unique_doc_ids)
        )
        return {"doc_id": unique_doc_ids, "spans": spans}

    return ShuffleRouter(POSITION_DTYPE, num_shards).receive(
        packets, build_spans, f"doc_id LONG, spans {SPANS_TYPE}"
    )
