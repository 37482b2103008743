"""Packing tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

Every piece starts as a partial partition of its own. The two most uneven partitions are merged again and again, the
fullest windows of one with the emptiest of the other, until one partition of nearly equal windows is left. If one of
its windows exceeds the capacity, the number of windows rises and differencing starts anew.

Each task packs its own documents in pools of a bounded size, so neither texts nor ids are shuffled.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.frames import text_or_empty
from clipyard.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from clipyard.llm.words import find_run_starts

_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint
"""
_POOL_BYTES = 4 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    filler_share: float = 0.05,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenise each `text`, end it with `end_id`, and place all ids in sequences of at most `capacity`.

    There is a row for each piece: doc_id, start, length, token_ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset. Sequence ids are unique but not consecutive. A document is cut where it is longer than a
    sequence. Besides, `filler_share` of the tokens are cut into small pieces that even the sequences out; they are
    taken from documents that are cut anyway, as far as those last. See `TextEncoder` for `word_by_word`.

    A null or empty text is the end id alone. Rows with a null or repeated `doc_id` are packed like all others, and
    other columns are ignored. An empty table gives no pieces. Each partition is sorted first and equal lengths go in
    that order, so that a task that runs again packs alike.
    """
    if capacity < 1 or not 0 <= filler_share <= 1:
        raise ValueError("capacity must be positive, and filler_share between 0 and 1")
    encoder = documents.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_file, word_by_word)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 32
        for pool in _split_into_pools(batches):
            ids, bounds = encoder.value.encode(pool["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            pieces = _pack_pool(
                pool["doc_id"], ids, bounds, capacity, filler_share, next_sequence
            )
            next_sequence = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces
            # Arrow would otherwise keep what it has freed for as long as the worker lives.
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """A row for each sequence: its `token_ids`, padded to the capacity, its `length` and its pieces' `offsets`."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(
        ordered["token_ids"], F.lit(b""), lambda so_far, ids: F.concat(so_far, ids)
    )
    padded = F.rpad(
        joined,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("token_ids"),
        F.sum("length").alias("length"),
        ordered["offset"].alias("offsets"),
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """The numbers of the pieces in each window, with as many windows as differencing needs to stay in capacity."""
    count = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    while True:
        windows = partition_by_differencing(lengths, count)
        excess = sum(max(0, load - capacity) for load, _ in windows)
        if not excess:
            return [members for _, members in windows]
        count += math.ceil(excess / capacity) + count // 1000


def partition_by_differencing(
    lengths: Sequence[int], count: int
) -> list[tuple[int, list[int]]]:
    """Load and pieces of at most `count` nearly equal windows, by the largest differencing method.

    A partial partition is a heap of its windows that aren't empty, so a merge costs only as much as the smaller one.
    """
    partitions = [
        (-length, piece, length, [(length, [piece])])
        for piece, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, name, fullest, larger = heapq.heappop(partitions)
        _, _, other_fullest, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The fullest windows of each side meet empty ones. The rest meet each other, in opposite order.
        overlap = max(0, len(larger) + len(smaller) - count)
        smaller.sort()
        emptiest = [heapq.heappop(larger) for _ in range(overlap)]
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(emptiest, reversed(smaller[:overlap]))
        ]
        for window in merged + smaller[overlap:]:
            heapq.heappush(larger, window)
        fullest = max(fullest, other_fullest, *(load for load, _ in merged))
        spread = fullest - (larger[0][0] if len(larger) == count else 0)
        heapq.heappush(partitions, (-spread, name, fullest, larger))
    return partitions[0][-1] if partitions else []


def split_into_pieces(
    sizes: np.ndarray, capacity: int, filler_share: float
) -> list[list[int]]:
    """The lengths of each document's pieces: whole windows, then its tail, which is halved down if it is filler.

    Differencing leaves the windows about as uneven as its smallest pieces are long, and whole texts are too coarse.
    """
    whole, tails = np.divmod(sizes, capacity)
    longest_first = np.argsort(-sizes, kind="stable")
    is_filler = np.zeros(len(sizes), bool)
    is_filler[longest_first] = (
        np.cumsum(tails[longest_first]) <= filler_share * tails.sum()
    )
    grains = itertools.cycle(
        [max(1, capacity >> halvings) for halvings in (4, 5, 6, 7)]
    )
    pieces = [[capacity] * count for count in whole.tolist()]
    for lengths, rest, fine in zip(pieces, tails.tolist(), is_filler.tolist()):
        while rest:
            lengths.append(min(rest, next(grains)) if fine else rest)
            rest -= lengths[-1]
    return pieces


def _pack_pool(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    capacity: int,
    filler_share: float,
    first_sequence: int,
) -> pa.RecordBatch:
    sizes = np.diff(bounds)
    by_document = split_into_pieces(sizes, capacity, filler_share)
    owners = np.repeat(np.arange(len(sizes)), list(map(len, by_document)))
    lengths = np.fromiter(itertools.chain.from_iterable(by_document), np.int64)
    partial = np.flatnonzero(lengths < capacity)
    windows = [
        np.sort(partial[members])
        for members in pack_windows(lengths[partial].tolist(), capacity)
    ]
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for sequence, members in enumerate(
        [*windows, *np.argwhere(lengths == capacity)], first_sequence
    ):
        sequences[members] = sequence
        offsets[members] = np.cumsum(lengths[members]) - lengths[members]
    cuts = np.cumulative_sum(lengths, include_initial=True)
    buffers = [None, pa.py_buffer(cuts * TOKEN_ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "start": cuts[:-1] - bounds[owners],
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
            "doc_tokens": sizes[owners],
            "sequence_id": sequences,
            "offset": offsets,
        }
    )


def _split_into_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in even parts of a bounded size."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        starts = find_run_starts(
            (ends - 1) * math.ceil(ends[-1] / _POOL_BYTES) // ends[-1]
        )
        yield from (
            batch[start:end]
            for start, end in itertools.pairwise([*starts.tolist(), len(batch)])
        )
