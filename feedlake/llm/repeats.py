"""Exact substring deduplication across documents using a distributed suffix array.

A byte is removed if it lies in a *window* of `min_length` bytes that also occurs in a document with
a smaller id. No task loads the whole corpus. Identical windows are co-located by their *anchor*
(minimizer), the smallest hash among the shorter fixed-length substrings they contain:

1. The corpus is stored as blocks of whole documents, and their anchors are counted. A window whose
   anchor occurs in no other document cannot be a duplicate, so it is never shuffled to a bucket.
2. The remaining windows are shuffled to their anchor's bucket, with overlapping windows merged into
   one *piece*. Each block emits a piece once, for the earliest of its documents that contains it.
   To avoid skew, the windows of a hot anchor are partitioned individually by their own hash.
3. Each bucket sorts its suffixes one part at a time (see `suffix_sort`), so identical windows share
   a rank. Occurrences outside the earliest document are sent back to their blocks and removed.

Hashes are used only for partitioning. Window equality is always checked on the bytes.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    PREFIX_BYTE_MASKS,
    GOLDEN_RATIO_64,
    Batches,
    sliding_uint64_view,
    flatten_list_array,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    iter_text_blocks,
    texts_to_buffer,
    to_binary,
    to_list_array,
)
from feedlake.llm.expressions import select_ids_and_bytes
from feedlake.llm.suffix_sort import suffix_ranks
from feedlake.sources.workspace import materialize

WINDOW_BYTES = 50

_ANCHOR_BYTES = 24
_BUCKET_PARTS = 16
_SLICE_BYTES = 1 << 15
_MAX_ID = np.iinfo(np.int64).max

_BLOCK_SCHEMA = "block bigint, n_bytes bigint, packed binary"
_ANCHOR_SCHEMA = "bucket int, block bigint, keys array<int>, counts array<int>, shared array<boolean>"
_TOTALS_SCHEMA = "bucket int, block bigint, keys array<int>, counts array<int>"
_PIECE_SCHEMA = (
    "bucket int, block bigint, texts binary, parts array<tinyint>, windows array<int>, "
    "doc_ids array<bigint>, copies array<int>, starts array<int>, spans array<int>"
)
_SPAN_SCHEMA = "block bigint, spans array<int>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = WINDOW_BYTES,
    block_bytes: int = 2 << 20,
    skew_threshold: int = 20_000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed UTF-8 byte `spans`, and `kept` bytes.

    Spans are maximal and sorted, with an exclusive `end`; they may split a multi-byte character.
    Windows never cross document boundaries and are matched against the original input. Rows with
    the same id are not deduplicated against each other, and null ids sort last. A null text is
    treated as empty; other columns are ignored.

    Args:
        min_length: Minimum length of a duplicate substring, in bytes.
        block_bytes: Bytes of text that a task loads at a time, and corpus bytes per suffix sort.
        skew_threshold: Anchors with more occurrences than this are split across buckets. Like
            `block_bytes`, it bounds memory use without affecting the result.
    """
    if min_length < 1:
        raise ValueError("a repeat is at least one byte long")
    texts = select_ids_and_bytes(documents)
    stored = materialize(
        texts.mapInArrow(partial(_pack_blocks, block_bytes), _BLOCK_SCHEMA)
    )
    n_bytes = stored.agg(F.sum("n_bytes")).first()[0] or 0
    cores = documents.sparkSession.sparkContext.defaultParallelism
    job = _DuplicateSearch(
        min_length,
        max(n_bytes // block_bytes // _BUCKET_PARTS, 8 * cores),
        skew_threshold,
    )

    blocks = stored.select("block", "packed")
    anchors = blocks.mapInArrow(job.count_anchors, _ANCHOR_SCHEMA)
    repeated_anchors = anchors.groupBy("bucket").applyInArrow(
        _filter_repeated_anchors, _TOTALS_SCHEMA
    )
    by_block = blocks.groupBy("block")
    pieces = by_block.cogroup(repeated_anchors.groupBy("block")).applyInArrow(
        lambda block, anchors: job.cut_pieces(block, anchors), _PIECE_SCHEMA
    )
    spans = pieces.groupBy("bucket").applyInArrow(
        lambda bucket: job.find_spans(bucket), _SPAN_SCHEMA
    )
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _Block:
    """A deserialized block of documents, with their bytes concatenated into one buffer."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        documents = pa.ipc.open_stream(row["packed"][0].as_buffer()).read_all()
        self.number = row["block"][0].as_py()
        self.ids = documents["doc_id"]
        self.data, self.offsets = texts_to_buffer(documents["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return np.asarray(self.ids.fill_null(_MAX_ID))[self.document_at(positions)]


class _Pieces(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with their block offsets and window counts."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "_Pieces":
        return _Pieces(*(field[selection] for field in self))


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        iter_text_blocks(batches, block_bytes), first_block_id
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
            stream.write(block)
        row = {
            "block": block_id,
            "n_bytes": block.nbytes,
            "packed": sink.getvalue().to_pybytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps. An anchor holds its bucket in the high 32 bits and a key in the low 32."""

    length: int
    buckets: int
    hot_anchor: int

    def count_anchors(self, batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch.slice(row, 1))
                starts, _, anchors = self._pieces(block)
                order = np.argsort(anchors)
                run_starts, counts = runs(anchors[order])
                doc_idx = block.document_at(starts)[order]
                anchors = anchors[order][run_starts]
                is_shared = np.minimum.reduceat(
                    doc_idx, run_starts
                ) < np.maximum.reduceat(doc_idx, run_starts)
                bucket_starts, sizes = runs(anchors >> 32)
                yield pa.record_batch(
                    {
                        "bucket": (anchors[bucket_starts] >> 32).astype(np.int32),
                        "block": np.full(len(bucket_starts), block.number),
                        "keys": to_list_array(anchors.astype(np.int32), sizes),
                        "counts": to_list_array(counts.astype(np.int32), sizes),
                        "shared": to_list_array(is_shared, sizes),
                    }
                )

    def cut_pieces(self, stored: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        """Return one row per bucket with the distinct texts and start offsets of candidate pieces.

        Duplicate spans already resolved within the block are included in the first row.
        """
        block = _Block(stored)
        pieces = self._pieces(block)
        pieces, _, piece_spans = self._drop_later(
            block, pieces.take(_lookup_anchor_counts(pieces, repeated_anchors) > 0)
        )
        pieces = self._split(
            block,
            pieces,
            _lookup_anchor_counts(pieces, repeated_anchors) > self.hot_anchor,
        )
        pieces, text_codes, window_spans = self._drop_later(block, pieces)
        local_spans = _merged(*np.hstack([piece_spans, window_spans]))

        sort_keys = (pieces.anchors >> 32 << 32) + text_codes
        order = np.argsort(sort_keys)
        run_starts, copies = runs(sort_keys[order])
        distinct = pieces.take(order[run_starts])
        all_starts = pieces.starts[order].astype(np.int32)
        bucket_starts, sizes = runs(distinct.anchors >> 32)
        texts, lengths = self._texts(block, distinct)
        return pa.table(
            {
                "bucket": (distinct.anchors[bucket_starts] >> 32).astype(np.int32),
                "block": np.full(len(bucket_starts), block.number),
                "texts": _compress_texts(
                    to_binary(texts, np.add.reduceat(lengths, bucket_starts))
                ),
                "parts": to_list_array(
                    (distinct.anchors % _BUCKET_PARTS).astype(np.int8), sizes
                ),
                "windows": to_list_array(distinct.windows.astype(np.int32), sizes),
                "doc_ids": to_list_array(block.id_at(distinct.starts), sizes),
                "copies": to_list_array(copies.astype(np.int32), sizes),
                "starts": to_list_array(
                    all_starts, np.add.reduceat(copies, bucket_starts)
                ),
                "spans": to_list_array(
                    local_spans.astype(np.int32),
                    len(local_spans) * (bucket_starts == 0),
                ),
            }
        )

    def find_spans(self, bucket: pa.Table) -> pa.Table:
        """Return each block's spans that occur in an earlier document, as flat start/end pairs."""
        windows, sizes = flatten_list_array(bucket["windows"])
        starts, starts_per_row = flatten_list_array(bucket["starts"])
        ids, copies, parts = (
            flatten_list_array(bucket[x])[0] for x in ("doc_ids", "copies", "parts")
        )
        texts = _decompress_texts(bucket["texts"], windows + self.length - 1, sizes)
        positions = (segment_ids(starts_per_row) << 32) + starts
        part_spans = []
        for part in np.unique(parts):
            in_part = parts == part
            part_positions = positions[np.repeat(in_part, copies)]
            part_spans.append(
                self._later_spans(
                    texts.filter(in_part), ids[in_part], copies[in_part], part_positions
                )
            )

        spans = _merged(*np.concatenate(part_spans).reshape(-1, 2).T)
        span_lists = to_list_array(
            spans.astype(np.int32), np.bincount(spans >> 32, minlength=len(bucket))
        )
        local_spans = bucket.select(["block", "spans"])
        all_spans = pa.concat_tables(
            [
                local_spans,
                pa.table([bucket["block"], span_lists], None, local_spans.schema),
            ]
        )
        return all_spans.filter(pc.greater(pc.list_value_length(all_spans["spans"]), 0))

    def _later_spans(
        self,
        texts: pa.Array,
        ids: np.ndarray,
        copies: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Find duplicate spans by suffix sorting; each piece has `copies` entries in `positions`."""
        encoded = texts.dictionary_encode()
        text_codes, (data, offsets) = np.asarray(encoded.indices), texts_to_buffer(
            encoded.dictionary
        )
        windows = np.diff(offsets) - self.length + 1
        ranks = suffix_ranks(data, concat_ranges(offsets[:-1], windows), self.length)
        first_ids = _min_by_group(
            ranks, np.repeat(_min_by_group(text_codes, ids), windows)
        )[ranks]

        piece_idx = segment_ids(copies)
        counts = windows[text_codes[piece_idx]]
        suffixes = concat_ranges(
            lengths_to_offsets(windows)[text_codes[piece_idx]], counts
        )
        duplicate_starts = concat_ranges(positions, counts)[
            first_ids[suffixes] < np.repeat(ids[piece_idx], counts)
        ]
        return _merged(duplicate_starts, duplicate_starts + self.length)

    def _drop_later(
        self, block: _Block, pieces: _Pieces
    ) -> tuple[_Pieces, np.ndarray, np.ndarray]:
        """Drop pieces whose text also occurs in an earlier document in the same block.

        Returns the remaining pieces, the dictionary codes of their texts, and the dropped spans.
        """
        text_codes = np.asarray(
            to_binary(*self._texts(block, pieces)).dictionary_encode().indices
        )
        ids = block.id_at(pieces.starts)
        is_duplicate = ids > _min_by_group(text_codes, ids)[text_codes]
        dropped = pieces.take(is_duplicate)
        spans = np.stack(
            [dropped.starts, dropped.starts + dropped.windows + self.length - 1]
        )
        return pieces.take(~is_duplicate), text_codes[~is_duplicate], spans

    def _split(self, block: _Block, pieces: _Pieces, is_hot: np.ndarray) -> _Pieces:
        """Split pieces with hot anchors into single windows, each anchored by its own hash."""
        starts = concat_ranges(pieces.starts[is_hot], pieces.windows[is_hot])
        anchors = self._anchors(
            _hashes_at(sliding_uint64_view(block.data), starts, self.length)
        )
        single_windows = _Pieces(starts, np.ones_like(starts), anchors)
        return _Pieces(
            *map(np.concatenate, zip(pieces.take(~is_hot), single_windows, strict=True))
        )

    def _pieces(self, block: _Block) -> _Pieces:
        anchor_bytes = min(_ANCHOR_BYTES, (self.length + 1) // 2)
        n_candidates = self.length - anchor_bytes + 1
        minima = np.empty(max(block.offsets[-1] - self.length + 1, 0), np.uint64)
        for start in range(0, len(minima), _SLICE_BYTES):
            count = min(_SLICE_BYTES, len(minima) - start)
            chunks = sliding_uint64_view(block.data)[
                start : start + count + self.length - 1
            ].copy()
            hashes = _hashes_at(chunks, slice(count + n_candidates - 1), anchor_bytes)
            minima[start : start + count] = _sliding_minima(hashes, n_candidates)

        ends = np.maximum(block.offsets[1:] - self.length + 1, block.offsets[:-1])
        is_boundary = np.ones(len(minima) + 1, bool)
        np.not_equal(minima[1:], minima[:-1], out=is_boundary[1:-1])
        is_boundary[np.minimum(np.concatenate([block.offsets, ends]), len(minima))] = (
            True
        )
        bounds = np.flatnonzero(is_boundary)
        in_document = bounds[:-1] < ends[block.document_at(bounds[:-1])]
        starts = bounds[:-1][in_document]
        windows = np.diff(bounds)[in_document]

        # Split long runs, since periodic text can keep the same anchor indefinitely.
        n_splits = (windows + n_candidates - 1) // n_candidates
        split_offsets = n_candidates * concat_ranges(0, n_splits)
        starts = np.repeat(starts, n_splits) + split_offsets
        windows = np.repeat(windows, n_splits) - split_offsets
        return _Pieces(
            starts, np.minimum(windows, n_candidates), self._anchors(minima[starts])
        )

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) % np.uint64(self.buckets << 32)).view(np.int64)

    def _texts(self, block: _Block, pieces: _Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given pieces and the length of each."""
        lengths = pieces.windows + self.length - 1
        max_length = lengths.max(initial=1)
        padded = np.concatenate([block.data, np.zeros(max_length, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[
            pieces.starts
        ]
        return rows[np.arange(max_length) < lengths[:, None]], lengths


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress each value if that reduces its size; the shuffle codec compresses text poorly."""
    codec = pa.Codec("zstd", 1)
    values = texts.to_pylist()
    return pa.array(
        [min(x, codec.compress(x, asbytes=True), key=len) for x in values], pa.binary()
    )


def _decompress_texts(
    compressed: pa.ChunkedArray, lengths: np.ndarray, texts_per_value: np.ndarray
) -> pa.Array:
    codec = pa.Codec("zstd")
    sizes = np.add.reduceat(lengths, lengths_to_offsets(texts_per_value)[:-1])
    decompressed = [
        value if len(value) == size else codec.decompress(value, size, asbytes=True)
        for value, size in zip(compressed.to_pylist(), sizes, strict=True)
    ]
    return to_binary(np.frombuffer(b"".join(decompressed), np.uint8), lengths)


def _filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return the anchors that occur in more than one document, with their total counts."""
    keys, sizes = flatten_list_array(bucket["keys"])
    codes = np.asarray(pa.array(keys).dictionary_encode().indices)
    totals = np.bincount(codes, flatten_list_array(bucket["counts"])[0])[codes]
    is_repeated = (np.bincount(codes)[codes] > 1) | flatten_list_array(
        bucket["shared"]
    )[0]
    sizes = np.bincount(segment_ids(sizes)[is_repeated], minlength=len(sizes))
    counts = np.minimum(totals[is_repeated], np.iinfo(np.int32).max).astype(np.int32)
    columns = {
        "keys": to_list_array(keys[is_repeated], sizes),
        "counts": to_list_array(counts, sizes),
    }
    return pa.table(
        {"bucket": bucket["bucket"], "block": bucket["block"], **columns}
    ).filter(sizes > 0)


def _lookup_anchor_counts(pieces: _Pieces, repeated_anchors: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each piece's anchor, or 0 if it is in only one document."""
    keys, sizes = flatten_list_array(repeated_anchors["keys"])
    buckets = np.repeat(np.asarray(repeated_anchors["bucket"], np.int64), sizes)
    lookup_keys = pa.array((buckets << 32) + keys.view(np.uint32))
    indices = pc.index_in(pieces.anchors, lookup_keys).fill_null(len(lookup_keys))
    return np.append(flatten_list_array(repeated_anchors["counts"])[0], 0)[
        np.asarray(indices)
    ]


def _remove_spans(stored: pa.Table, reported: pa.Table) -> pa.Table:
    block = _Block(stored)
    raw_spans = flatten_list_array(reported["spans"])[0].reshape(-1, 2).astype(np.int64)
    # Shift each document by its index so adjacent spans from different documents are not merged.
    shifted = _merged(
        *(raw_spans.T + block.document_at(raw_spans[:, 0])), overlap=0
    ).reshape(-1, 2)
    shifted_offsets = block.offsets + np.arange(len(block.offsets))
    doc_idx = np.searchsorted(shifted_offsets, shifted[:, 0], side="right") - 1
    starts, ends = (shifted.T - shifted_offsets[doc_idx]).astype(np.int32)

    run_lengths = np.diff(
        (shifted.T - doc_idx).T.ravel(), prepend=0, append=block.offsets[-1]
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_bytes = np.diff(block.offsets)
    n_removed = np.bincount(doc_idx, ends - starts, len(n_bytes)).astype(np.int64)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": n_bytes,
            "spans": to_list_array(spans, np.bincount(doc_idx, minlength=len(n_bytes))),
            "kept": to_binary(block.data[:-8][is_kept], n_bytes - n_removed),
        }
    )


def _hashes_at(chunks: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """Hash `size` bytes at each start offset; `chunks` holds the eight bytes at every offset."""
    hashes = np.uint64(0)
    for offset in range(0, size, 8):
        hashes = hashes + (
            chunks[offset:][starts] & PREFIX_BYTE_MASKS[min(size - offset, 8)]
        )
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _min_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=-1) + 1, _MAX_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _merged(starts: np.ndarray, ends: np.ndarray, overlap: int = 1) -> np.ndarray:
    """Merge spans that share at least `overlap` bytes and return them as flat start/end pairs."""
    starts = np.sort(starts)
    sorted_ends = np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] + overlap > sorted_ends[:-1]
    return np.stack(
        [starts[is_boundary[:-1]], sorted_ends[is_boundary[1:]]], axis=1
    ).ravel()
