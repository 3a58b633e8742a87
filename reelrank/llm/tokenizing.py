"""Executor-side tokenization, cached so that each distinct word is tokenized only once."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelrank.functions.arrays import lengths_to_offsets
from reelrank.llm.hashing import run_sums, sorted_runs
from reelrank.llm.words import Words, expand_ranges

# A tokenizer ignores whitespace if it encodes this text the same way whole and word by word.
PROBE_TEXT = "It's 10 o'clock,  isn't\tit?\n\n\"Très\v \u0301bien\"\f-- ΟΔΟΣ\r\nend. "

# A worker's word cache is cleared once it exceeds this many token ids.
MAX_CACHED_IDS = 8_000_000

# Tokenizer batch size; the tokenizer uses a few hundred bytes per token.
STRINGS_PER_CALL = 64

# Per-string overhead is about the cost of a word, so uncached words are joined with a delimiter.
WORDS_PER_STRING, MARK = 256, b"~"


class Encoder:
    """Wraps a ``tokenizers`` file that is read on the driver and broadcast to the executors.

    Python workers reuse broadcast values, so the word cache persists across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_word_by_word(self) -> bool:
        full_text = self._tokenize([PROBE_TEXT.encode()])
        per_word = self._tokenize(PROBE_TEXT.encode().split())
        return np.array_equal(full_text[0], per_word[0])

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts. No special tokens are added."""
        if not self._works_word_by_word:
            return self._tokenize(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
        words = Words(texts)
        order, counts = sorted_runs(words.hashes)
        entries = np.empty(len(order), np.int64)
        entries[order] = np.repeat(
            self._recall(words, order[lengths_to_offsets(counts)[:-1]]), counts
        )
        starts = entries >> 32
        lengths = entries & 0xFFFFFFFF
        return self._ids[expand_ranges(starts, lengths)], run_sums(
            lengths, words.counts
        )

    def _recall(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Look up each word's packed (offset, length) cache entry, tokenizing any cache misses.

        ``word_indices`` must be sorted by word hash.
        """
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        hashes = words.hashes[word_indices]
        slots = np.searchsorted(self._hashes, hashes)
        entries = self._entries[slots]
        is_miss = self._hashes[slots] != hashes
        bounds = zip(
            words.starts[word_indices[is_miss]].tolist(),
            words.ends[word_indices[is_miss]].tolist(),
        )
        ids, lengths = self._tokenize_words(
            [words.raw[start:end] for start, end in bounds]
        )
        entries[is_miss] = (
            len(self._ids) + lengths_to_offsets(lengths)[:-1] << 32 | lengths
        )
        self._ids = np.append(self._ids, ids)
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._entries = np.insert(self._entries, slots[is_miss], entries[is_miss])
        return entries

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps searchsorted results in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _tokenize_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        delimiter_ids = self._tokenize([MARK])[0]
        results = [self._tokenize([])]
        for batch in batched(words, WORDS_PER_STRING):
            ids, _ = self._tokenize([(b" %s " % MARK).join(batch)])
            # Delimiters mark word boundaries, unless a word's tokens also include the delimiter id.
            if (
                len(delimiter_ids) == 1
                and len(ends := np.flatnonzero(ids == delimiter_ids[0]))
                == len(batch) - 1
            ):
                results.append(
                    (
                        np.delete(ids, ends),
                        np.diff(ends, prepend=-1, append=len(ids)) - 1,
                    )
                )
            else:
                results.append(self._tokenize(batch))
        return tuple(map(np.concatenate, zip(*results)))

    def _tokenize(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for batch in batched(
            (text.decode(errors="replace") for text in texts), STRINGS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )
