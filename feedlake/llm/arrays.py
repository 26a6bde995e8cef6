"""NumPy helpers for vectorized, byte-level processing of text batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.expressions import WHITE_SPACE

Batches = Iterator[pa.RecordBatch]

# The increment of the SplitMix64 generator; `mix` is its output function.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Index n holds the mask for the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

NOT_SPACE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])

_BLOCK_BYTES = 1 << 19
_ROW_BYTES = 1 << 9


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, counts = runs(sorted_values)
    return sorted_values[starts], counts


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def texts_to_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null texts as one buffer with eight trailing zero bytes, and their offsets."""
    combined = pa.chunked_array(texts).cast(pa.large_binary()).combine_chunks()
    if not len(combined):
        return np.zeros(8, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = combined.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(combined) + 1, 8 * combined.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and segment lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of non-null lists."""
    lengths = np.asarray(pc.list_value_length(lists), np.int64)
    return np.asarray(pc.list_flatten(lists)), lengths


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Batches:
    """Split batches into blocks with about `block_bytes` of `text` to keep temporary arrays small.

    A text is never split, and every row counts as at least `_ROW_BYTES`, even if it is empty.
    """
    for batch in batches:
        sizes = np.maximum(np.asarray(pc.binary_length(batch["text"])), _ROW_BYTES)
        offsets = lengths_to_offsets(sizes)
        num_blocks = max(round(sizes.sum() / block_bytes), 1)
        for start, num_rows in zip(
            *runs(offsets[:-1] * num_blocks // offsets[-1]), strict=True
        ):
            yield batch.slice(start, num_rows)


class TokenizedWords(NamedTuple):
    """The words of a batch of texts, in input order.

    Attributes:
        hashes: A 64-bit hash of each whole word.
        heads: Each word's first eight bytes, padded with zeros.
        counts: The number of words in each text.
    """

    hashes: np.ndarray
    heads: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE
) -> TokenizedWords:
    """Tokenize texts into runs of bytes marked in `is_word_byte`, lowercasing ASCII letters."""
    data, offsets = texts_to_buffer(texts)
    data += ((data - np.uint8(ord("A"))) < 26).view(np.uint8) << 5
    in_word = is_word_byte.take(data[:-8])
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64_view(data)
    heads = chunks[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        chunks[starts[word_idx] + tail_offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix(mix(tails) + tail_offsets.view(np.uint64)))
    return TokenizedWords(hashes, heads, np.diff(np.searchsorted(starts, offsets)))
