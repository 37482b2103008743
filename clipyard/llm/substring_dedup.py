"""Substring deduplication: remove passages that also occur in an earlier document, using fixed-block anchors.

1. Split each document into blocks of half the minimum passage length, so any repeated passage contains a full block
   of the earliest document it occurs in. These blocks (anchors) form the index.
2. Probe the index with a rolling window at every word offset of every document.
3. Extend each hit in both directions. Pairwise extension would be quadratic for a passage shared by many documents,
   so all full-length windows around the hits (extensions) are grouped by fingerprint instead. Those that also occur
   in an earlier document are merged into maximal repeats.

Hashes and matches are shuffled as packed arrays, one per batch and bucket. To limit skew, each batch first resolves
matches among its own documents (the "settled" role) and emits each hash only once, so a passage found in a third of
all documents adds little more to its bucket than any other. Partitions are sorted first, so a retried task forms the
same batches and produces the same output.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.bloom import bloom_join
from clipyard.llm.frames import wrap_rows, checkpoint_and_free_shuffle, unwrap_rows
from clipyard.llm.words import (
    SECOND_BASE,
    hash_windows,
    hash_words,
    find_run_starts,
    mix64,
    iter_utf8_texts,
)
from clipyard.session import task_count

_Entries = dict[str, np.ndarray]

# Shuffle layouts for anchors and probes (whose bucket id carries additional hash bits), extensions, and matches.
_ANCHOR_LAYOUT = {"key": np.uint32, "doc_id": np.int64, "place": np.int32}
_EXTENSION_LAYOUT = {
    "key": np.uint64,
    "check": np.uint32,
    "doc_id": np.int64,
    "place": np.int32,
}
_POSITION_LAYOUT = {"doc_id": np.int64, "place": np.int32}

_WORDS_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BUCKET = 64 << 20
_EXTENSIONS_PER_BUCKET = 2 << 20


def find_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return `doc_id` and `passages` for each document that contains repeated passages.

    `passages` is an array of word offsets, `start` (inclusive) and `end` (exclusive). A passage is a maximal span
    covered by windows of `min_words` words that also occur verbatim in a document with a smaller id. Words are split
    on ASCII whitespace, and windows are compared by 96-bit fingerprints. Rows with a null id are ignored, and rows
    that share an id are assumed to be copies of the same document.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna()
    block = (min_words + 1) // 2
    num_tasks = task_count(documents.sparkSession)

    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    buckets = max(num_tasks, math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET))
    build_index = partial(_emit_anchors_and_probes, block=block, buckets=buckets)
    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_index, _packed_schema(_ANCHOR_LAYOUT)
    )
    shuffled = packed.repartitionById(buckets, "bucket").sortWithinPartitions("role")
    hits = shuffled.mapInArrow(
        partial(_match_probes, buckets=buckets), _packed_schema(_POSITION_LAYOUT)
    )
    candidate_spans = checkpoint_and_free_shuffle(
        _merge_spans(
            hits.repartitionById(buckets, "bucket"), block - min_words, min_words
        )
    )

    (num_words,) = (
        candidate_spans.select(F.inline("passages"))
        .agg(F.sum(F.col("end") - F.col("start")))
        .first()
    )
    buckets = max(num_tasks, math.ceil((num_words or 0) / _EXTENSIONS_PER_BUCKET))
    extend = partial(_extend_hits, width=min_words, buckets=buckets)
    packed = (
        bloom_join(texts, candidate_spans)
        .sortWithinPartitions("doc_id")
        .mapInArrow(extend, _packed_schema(_EXTENSION_LAYOUT))
    )
    shuffled = packed.repartitionById(buckets, "bucket")
    repeats = shuffled.mapInArrow(
        partial(_find_later_occurrences, buckets=buckets),
        _packed_schema(_POSITION_LAYOUT),
    )
    return checkpoint_and_free_shuffle(
        _merge_spans(repeats.repartitionById(buckets, "bucket"), 0, min_words)
    )


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text`, and add `n_words`, `n_removed` and `passages`.

    Passages are detected on the original input, and the earliest document keeps all of its occurrences. Whitespace
    between the remaining words is preserved. Null text stays null and counts as zero words. Existing columns with the
    same names as the added ones are replaced. Texts are searched in full, and empty input produces an empty DataFrame.
    """

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        )
        return pa.array(
            list(map(_remove_passages, iter_utf8_texts(texts), passages.to_pylist())),
            result_type,
        )

    wrapped = wrap_rows(documents, doc_id=F.col("doc_id").cast("bigint"))
    joined = bloom_join(wrapped, find_repeated_passages(documents, min_words), "left")
    return unwrap_rows(
        joined.withColumn("cut", strip_passages("row.text", "passages")),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        passages=F.coalesce("passages", F.array()),
    )


def _emit_anchors_and_probes(
    batches: Iterator[pa.RecordBatch], block: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit anchors and probes, deduplicated by hash within each batch.

    When documents in a batch share a hash, the anchor comes from the earliest and the probe from the latest, and all
    of them are recorded as hits.
    """
    hashed_documents = (
        (doc_id, 0, hash_words(text.split()))
        for batch in batches
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_utf8_texts(batch["text"])
        )
    )
    for hashes, starts, windows in _iter_window_batches(hashed_documents, block):
        windows["key"] = hash_windows(hashes, block)[starts]
        min_doc_ids, max_doc_ids = _doc_id_range_per_hash(windows)
        anchors = _take_entries(windows, windows["place"] % block == 0)
        yield _pack_entries(
            _take_entries(
                anchors, anchors["doc_id"] == _doc_id_range_per_hash(anchors)[0]
            ),
            "anchor",
            buckets,
            _ANCHOR_LAYOUT,
        )
        yield _pack_entries(
            _take_entries(windows, windows["doc_id"] == max_doc_ids),
            "probe",
            buckets,
            _ANCHOR_LAYOUT,
        )
        yield _pack_entries(
            _take_entries(windows, min_doc_ids != max_doc_ids),
            "settled",
            buckets,
            _ANCHOR_LAYOUT,
        )


def _match_probes(
    parcels: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit the positions of probes that match an anchor from an earlier document, and of the matched anchors.

    Anchors must come first in the input and are held in memory. The far more numerous probes are streamed.
    """
    buffered_batches = []
    for batch in filter(len, parcels):
        buffered_batches.append(batch)
        if batch["role"][-1].as_py() != "anchor":
            break
    anchors = _unpack_entries(buffered_batches, "anchor", _ANCHOR_LAYOUT)
    anchors = _take_entries(anchors, np.lexsort([anchors["doc_id"], anchors["key"]]))
    # Append a sentinel that never matches, so the binary search needs no bounds check.
    keys = np.append(anchors["key"], np.uint32(2**32 - 1))
    anchor_doc_ids = np.append(anchors["doc_id"], np.iinfo(np.int64).max)
    is_matched = np.zeros(len(keys), bool)
    for batch in itertools.chain(buffered_batches, parcels):
        probes = _unpack_entries([batch], "probe", _ANCHOR_LAYOUT)
        indices = np.searchsorted(keys, probes["key"])
        is_hit = (keys[indices] == probes["key"]) & (
            anchor_doc_ids[indices] < probes["doc_id"]
        )
        is_matched[indices[is_hit]] = True
        yield _pack_matches(_take_entries(probes, is_hit), buckets)
        yield _pack_matches(
            _unpack_entries([batch], "settled", _POSITION_LAYOUT), buckets
        )
    yield _pack_matches(
        _take_entries(anchors, is_matched[np.searchsorted(keys, anchors["key"])]),
        buckets,
    )


def _extend_hits(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit every window around a hit, resolving locally those that occur in an earlier document of the same batch."""

    def iter_candidate_spans() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for doc_id, text, spans in zip(
                batch["doc_id"].to_pylist(),
                iter_utf8_texts(batch["text"]),
                batch["passages"],
            ):
                words = text.split()
                for span in spans.as_py():
                    yield doc_id, span["start"], hash_words(
                        words[span["start"] : span["end"]]
                    )

    for hashes, starts, windows in _iter_window_batches(iter_candidate_spans(), width):
        windows["key"] = hash_windows(hashes, width)[starts]
        windows["check"] = hash_windows(hashes, width, SECOND_BASE)[starts].astype(
            np.uint32
        )
        is_earliest = windows["doc_id"] == _doc_id_range_per_hash(windows)[0]
        yield _pack_entries(
            _take_entries(windows, is_earliest), "extension", buckets, _EXTENSION_LAYOUT
        )
        yield _pack_entries(
            _take_entries(windows, ~is_earliest), "settled", buckets, _EXTENSION_LAYOUT
        )


def _find_later_occurrences(
    parcels: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    batches = list(parcels)
    windows = _unpack_entries(batches, "extension", _EXTENSION_LAYOUT)
    yield _pack_matches(
        _take_entries(windows, windows["doc_id"] > _doc_id_range_per_hash(windows)[0]),
        buckets,
    )
    yield _pack_matches(_unpack_entries(batches, "settled", _POSITION_LAYOUT), buckets)


def _iter_window_batches(
    spans: Iterator[tuple[int, int, np.ndarray]], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Entries]]:
    """Group (doc id, start offset, word hashes) spans into batches.

    Yields the concatenated word hashes, each window's start index in them, and each window's doc id and word offset.
    """
    spans = (span for span in spans if len(span[2]) >= width)
    for first_span in spans:
        batch = [first_span]
        num_words = len(first_span[2])
        while num_words < _WORDS_PER_BATCH and (span := next(spans, None)):
            batch.append(span)
            num_words += len(span[2])
        doc_ids, span_starts, hashes = zip(*batch)
        window_counts = np.array(
            [len(word_hashes) - width + 1 for word_hashes in hashes]
        )
        span_indices = np.repeat(np.arange(len(batch)), window_counts)
        window_indices = np.arange(len(span_indices))
        positions = (
            window_indices
            + (np.array(span_starts) - np.cumsum(window_counts) + window_counts)[
                span_indices
            ]
        )
        windows = {
            "doc_id": np.array(doc_ids, np.int64)[span_indices],
            "place": positions.astype(np.int32),
        }
        yield np.concatenate(hashes), window_indices + span_indices * (
            width - 1
        ), windows


def _doc_id_range_per_hash(entries: _Entries) -> np.ndarray:
    """Return, for each entry, the minimum and maximum doc id among entries with the same hash."""
    hash_columns = [entries[name] for name in ("check", "key") if name in entries]
    order = (
        np.argsort(entries["key"])
        if len(hash_columns) == 1
        else np.lexsort(hash_columns)
    )
    starts = find_run_starts(*(column[order] for column in hash_columns))
    doc_ids = entries["doc_id"][order]
    group_sizes = np.diff(starts, append=len(order))
    bounds = np.empty((2, len(order)), np.int64)
    for bound, reducer in zip(bounds, (np.minimum, np.maximum)):
        bound[order] = np.repeat(reducer.reduceat(doc_ids, starts), group_sizes)
    return bounds


def _take_entries(entries: _Entries, indexer: np.ndarray) -> _Entries:
    return {name: values[indexer] for name, values in entries.items()}


def _packed_schema(layout: dict[str, type]) -> str:
    return ", ".join(
        ["bucket int", "role string", *(f"`{name}` binary" for name in layout)]
    )


def _pack_entries(
    entries: _Entries, role: str, buckets: int, layout: dict[str, type]
) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket. "settled" entries need no hash and are bucketed by doc id."""
    if role == "settled":
        zeroed_hashes = {
            name: np.zeros_like(entries[name])
            for name in ("key", "check")
            if name in entries
        }
        entries, bucket_ids = (
            entries | zeroed_hashes,
            mix64(entries["doc_id"].view(np.uint64)) % buckets,
        )
    else:
        bucket_ids = (entries["key"] >> 32) % buckets
    sorted_keys = np.sort(
        bucket_ids << 32 | np.arange(len(bucket_ids), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    bucket_ids = (sorted_keys >> 32).astype(np.int32)
    starts = find_run_starts(bucket_ids)
    columns = {"bucket": bucket_ids[starts], "role": pa.repeat(role, len(starts))}
    for name, dtype in layout.items():
        values = entries[name].astype(dtype, copy=False)[order]
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, values))]
        )
    return pa.record_batch(columns)


def _unpack_entries(
    parcels: list[pa.RecordBatch], role: str, layout: dict[str, type]
) -> _Entries:
    role_batches = [batch.filter(pc.equal(batch["role"], role)) for batch in parcels]
    return {
        name: np.frombuffer(
            b"".join(
                packed.as_buffer() for batch in role_batches for packed in batch[name]
            ),
            dtype,
        )
        for name, dtype in layout.items()
    }


def _pack_matches(entries: _Entries, buckets: int) -> pa.RecordBatch:
    return _pack_entries(entries, "settled", buckets, _POSITION_LAYOUT)


def _merge_spans(matches: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Expand each match to [position + start_offset, position + end_offset) and merge into `passages` per document."""

    def merge_partition(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _unpack_entries(list(parcels), "settled", _POSITION_LAYOUT)
        doc_ids, doc_indices = np.unique(entries["doc_id"], return_inverse=True)
        # Put the document index in the high 32 bits of the sort key so that spans never merge across documents.
        sorted_keys = np.sort(doc_indices << 32 | entries["place"])
        run_starts = np.flatnonzero(
            np.diff(sorted_keys, prepend=-(1 << 32)) > end_offset - start_offset
        )
        starts = sorted_keys[run_starts].astype(np.int32) + start_offset
        ends = (
            np.maximum.reduceat(sorted_keys, run_starts).astype(np.int32) + end_offset
        )
        passages = pa.StructArray.from_arrays(
            [np.maximum(starts, 0), ends], ["start", "end"]
        )
        list_offsets = np.append(
            find_run_starts(sorted_keys[run_starts] >> 32), len(run_starts)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "passages": pa.ListArray.from_arrays(list_offsets, passages),
            }
        )

    return matches.mapInArrow(
        merge_partition, "doc_id bigint, passages array<struct<start: int, end: int>>"
    )


def _remove_passages(
    text: bytes, passages: list[dict[str, int]] | None
) -> tuple[bytes | None, int, int]:
    """Remove each passage and its trailing whitespace.

    Returns the remaining text (None if there are no passages), the original word count and the removed word count.
    """
    if not passages:
        return None, len(text.split()), 0
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    word_spans = np.minimum(
        [(passage["start"], passage["end"]) for passage in passages],
        len(word_starts) - 1,
    )
    byte_offsets = [0, *word_starts[word_spans.ravel()].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in itertools.batched(byte_offsets, 2)
    )
    return remaining_text, len(word_starts) - 1, int(np.diff(word_spans).sum())
