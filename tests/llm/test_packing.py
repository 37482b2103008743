"""Tests for sequence packing: lossless token round trips, and Karmarkar-Karp differencing against a naive reference."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clipyard.llm import queries
from clipyard.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_windows,
    pack_documents,
)
from clipyard.session import with_settings
from tests.llm.support import documents, get_tokenizer_path, with_conflicting_columns
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples


def encode_texts(texts: list[str | None], tokenizer_file: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [1] for encoding in encodings]


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_raw_rows(sample_dir, "documents")
    }
    tokens_by_doc = dict(
        zip(texts, encode_texts(list(texts.values()), queries.TOKENIZER_FILE))
    )
    pieces = collect_sorted_tuples(queries.packed_pieces(spark, sample_dir))
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (
            start == packed_counts[doc_id]
            and length > 0
            and doc_tokens == len(tokens_by_doc[doc_id])
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for *_, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) >= 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_texts_round_trip_through_padded_sequences(spark, name, word_by_word):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ\x0bé ́a\xa0b\x1c 🙂 12",
        "a<|endoftext|>b",
        "long text " * 3000,
    ]
    texts += [f"text number {number} " * number for number in range(20)]
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        docs_df = with_conflicting_columns(documents(spark, texts), "start", "length")
        pieces_df = pack_documents(
            docs_df, get_tokenizer_path(name), 1, capacity=32, word_by_word=word_by_word
        )
        sequences = {
            row["sequence_id"]: row
            for row in collect_dicts(assemble_sequences(pieces_df, 32, pad_id=70_000))
        }
        placements = collect_sorted_tuples(
            pieces_df, "doc_id", "start", "length", "sequence_id", "offset"
        )
    restored_tokens = [[] for _ in texts]
    for doc_id, _, length, sequence_id, offset in placements:
        sequence = sequences[sequence_id]
        token_ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        assert (
            token_ids[sequence["length"] :] == [70_000] * (32 - sequence["length"])
            and offset in sequence["offsets"]
        )
        restored_tokens[doc_id] += token_ids[offset : offset + length]
    assert restored_tokens == encode_texts(texts, name)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["a", "a", None], [1, 1, None])
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER_FILE)
    assert collect_sorted_tuples(
        pack_documents(docs_df, tokenizer_path, 1), "doc_id", "length"
    ) == [(None, 1), (1, 2), (1, 2)]
    assert pack_documents(docs_df.limit(0), tokenizer_path, 1).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 10, 40])
def test_differencing_matches_naive_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    load_tuples = [[length] + [0] * (count - 1) for length in lengths]
    while len(load_tuples) > 1:
        load_tuples.sort(key=lambda loads: max(loads) - min(loads))
        load_tuples.append(
            [
                a + b
                for a, b in zip(
                    sorted(load_tuples.pop()), sorted(load_tuples.pop(), reverse=True)
                )
            ]
        )
    windows = partition_by_differencing(lengths, count)
    assert sorted(
        sum(lengths[i] for i in piece_indices) for _, piece_indices in windows
    ) == sorted(load_tuples[0])


def test_window_count_increases_when_differencing_exceeds_capacity():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert [len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]
    assert pack_windows([], 8) == [] and sorted(map(len, pack_windows([4] * 5, 8))) == [
        1,
        2,
        2,
    ]
