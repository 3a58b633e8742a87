"""Conversion of per-document word spans between Arrow columns and flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import to_lists
from reelrank.llm.words import Words, merge_ranges

# Word indices are zero-based within each document, and the end is exclusive.
SPANS_TYPE = "ARRAY<STRUCT<start: LONG, end: LONG>>"

LOW_32_MASK = (1 << 32) - 1


def flatten_spans(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a column, treating nulls as empty."""
    spans = pc.list_flatten(column)
    counts = pc.list_value_length(column).fill_null(0)
    starts, ends = (
        np.asarray(pc.struct_field(spans, name)) for name in ("start", "end")
    )
    return np.repeat(np.arange(len(column)), np.asarray(counts)), starts, ends


def span_column(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a span column with ``num_rows`` rows, merging overlapping and adjacent spans."""
    starts, ends = merge_ranges(
        (row_indices << 32) + starts, (row_indices << 32) + ends
    )
    spans = pa.StructArray.from_arrays(
        [starts & LOW_32_MASK, ends & LOW_32_MASK], ["start", "end"]
    )
    return to_lists(spans, np.bincount(starts >> 32, minlength=num_rows))


def remove_spans(
    texts: pa.Array, words: Words, spans: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the texts with their spans removed, and the number of words removed from each.

    Spans must be disjoint. Null texts stay null.
    """
    row_indices, starts, ends = flatten_spans(spans)
    cleaned_texts = words.without(
        words.firsts[row_indices] + starts, words.firsts[row_indices] + ends
    )
    removed_counts = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None), removed_counts
