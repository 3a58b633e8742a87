"""Language-agnostic per-line counts used by the quality rules and the classifier."""

import string

import numpy as np
import pyarrow as pa

from reelrank.llm.hashing import (
    hash_ranges,
    is_first_occurrence,
    is_repeated,
    mix,
    run_sums,
)
from reelrank.llm.words import SPACES, Words, byte_class, coverage_mask

# Characters are counted by their UTF-8 lead byte. These bytes start the symbol and emoji ranges;
# all other non-ASCII characters are treated as letters.
SYMBOL_LEAD_BYTES = {0xC2, 0xE2, 0xF0}
LETTERS = byte_class(
    {*string.ascii_letters.encode(), *range(0xC0, 0x100)} - SYMBOL_LEAD_BYTES
)

CHARACTER_COUNTS = {
    "word_chars": byte_class({*range(0x80), *range(0xC0, 0x100)} - set(SPACES)),
    "n_letters": LETTERS,
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_stops": byte_class(b".!?"),
}
SENTENCE_ENDS = np.frombuffer(byte_class(b".!?\"')"), bool)

REPEAT_WINDOW, SHORT_WORD_BYTES = 8, 3

MEASURES = (
    *CHARACTER_COUNTS,
    "n_words",
    "n_short_words",
    "n_letterless_words",
    "n_stutters",
    "n_repeat_words",
    "n_closed_lines",
    "n_dup_lines",
)


def measure_lines(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``MEASURES`` of each non-blank line and the number of such lines per text.

    ``n_stutters`` counts consecutive duplicate words and ``n_repeat_words`` words in 8-grams repeated
    within a text. ``n_closed_lines`` flags terminal punctuation and ``n_dup_lines`` copies of earlier lines.
    """
    words = Words(texts)
    data = np.frombuffer(words.raw, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1)
    cumulative_words = np.searchsorted(words.starts, line_ends)
    word_counts = np.diff(cumulative_words, prepend=0)

    salts = mix(np.arange(len(texts)))
    ngram_starts, ngram_hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        is_repeated(ngram_hashes + salts[words.text_of[ngram_starts]])
    ]
    word_flags = {
        "n_short_words": words.ends - words.starts <= SHORT_WORD_BYTES,
        "n_letterless_words": ~np.logical_or.reduceat(
            words.bytes_in(LETTERS), words.starts
        ),
        "n_stutters": np.diff(words.hashes + salts[words.text_of], prepend=np.uint64(0))
        == 0,
        "n_repeat_words": coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
        ),
    }
    measures = {"n_words": word_counts}
    measures |= {
        name: run_sums(flags, word_counts) for name, flags in word_flags.items()
    }
    for name, table in CHARACTER_COUNTS.items():
        measures[name] = run_sums(words.bytes_in(table), line_lengths)

    non_blank = np.flatnonzero(word_counts)
    measures = {name: values[non_blank] for name, values in measures.items()}
    last_words = cumulative_words[non_blank] - 1
    line_ends = line_ends[non_blank]
    rows = words.text_of[last_words]
    line_hashes = hash_ranges(
        words.raw, line_ends + 1 - line_lengths[non_blank], line_ends
    )
    measures["n_closed_lines"] = SENTENCE_ENDS[data[words.ends[last_words] - 1]].astype(
        np.int64
    )
    measures["n_dup_lines"] = (~is_first_occurrence(line_hashes + salts[rows])).astype(
        np.int64
    )
    return measures, np.bincount(rows, minlength=len(texts))
