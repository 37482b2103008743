"""Encode texts as token ids inside a Spark task."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXTS_PER_CALL = 256
_WORD_CACHE_BYTES = 48 << 20


class TextEncoder:
    """A tokenizer wrapper for broadcasting. Each Python worker reuses its copy and word cache across tasks.

    With `word_by_word`, each distinct word is encoded once. This is many times faster and produces the same ids,
    provided the tokenizer drops whitespace and never merges across it.
    """

    def __init__(self, tokenizer_file: str, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Texts must not be null."""
        # Disable tokenizer parallelism because Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._word_by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The cache is the probe side, so the hash table is built on the smaller set."""
        match_indices = pc.index_in(self._words, distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_each(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._words.nbytes + self._ids.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(
                np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID_DTYPE)
            )
            lengths.extend(map(len, ids))
        return pa.ListArray.from_arrays(np.cumsum(lengths), np.concatenate(id_chunks))
