"""Encode batches of texts into packed unsigned token ids with a `tokenizers` model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablecontext.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_offsets,
    sizes_to_offsets,
)
from tablecontext.llm.words import rebatch_by_text_size

MAX_CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 256
_BY_WORD_TEST_TEXT = "It's  two\twords,\nor 12"


class IdEncoder:
    """Encodes full texts as token ids of type `dtype`, with no special tokens, plus `end_id`.

    `by_word` encodes each distinct word only once. This is several times faster and produces the
    same ids for tokenizers that discard whitespace; other tokenizers raise `ValueError`.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self.end_id = by_word, end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = "<u2" if max_id < 1 << 16 else "<u4"
        ids_by_word = np.concatenate(
            [self._ids(word) for word in _BY_WORD_TEST_TEXT.split()]
        )
        if by_word and not np.array_equal(ids_by_word, self._ids(_BY_WORD_TEST_TEXT)):
            raise ValueError(
                "this tokenizer's ids depend on the white space between words"
            )

    def encode(
        self, batches: Iterable[pa.RecordBatch], cache: dict
    ) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with packed binary `ids`. Null text is treated as empty.

        `cache` stores the ids of the first words seen, up to `MAX_CACHE_BYTES`, for later calls.
        """
        for batch in batches:
            chunks = list(rebatch_by_text_size([batch]))
            texts = (chunk["text"].fill_null("") for chunk in chunks)
            encoded = (
                self._wordwise(texts, cache)
                if self._by_word
                else map(self._whole, texts)
            )
            for chunk, (ids, offsets) in zip(chunks, encoded):
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                packed_ids = binary_array(
                    offsets + np.arange(len(offsets)), terminated_ids
                )
                yield chunk.append_column("ids", packed_ids).drop_columns("text")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            list(map(len, ids_per_text))
        )

    def _wordwise(
        self, chunks: Iterable[pa.Array], cache: dict
    ) -> Iterator[tuple[np.ndarray, ...]]:
        word_lists = [pc.ascii_split_whitespace(texts) for texts in chunks]
        offsets_per_chunk = [list_offsets(words) for words in word_lists]
        dict_encoded = pa.chunked_array(
            [words.flatten() for words in word_lists]
        ).dictionary_encode()
        del word_lists
        ids_per_word = self._recall(dict_encoded.chunks[-1].dictionary, cache)
        for words, word_offsets in zip(
            dict_encoded.chunks, offsets_per_chunk, strict=True
        ):
            data, offsets = to_byte_buffer(ids_per_word.take(words.indices))
            ids = data.view(self.dtype)
            yield ids, offsets[word_offsets] // ids.itemsize

    def _recall(self, words: pa.Array, cache: dict) -> pa.BinaryArray:
        cached_words, cached_ids = cache.get(
            "words", (words[:0], pa.array([], pa.binary()))
        )
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            indices[misses] = len(cached_words) + np.arange(len(misses))
            cached_words = pa.concat_arrays([cached_words, words.take(misses)])
            cached_ids = pa.concat_arrays([cached_ids, self._spell(words.take(misses))])
            if cached_words.nbytes + cached_ids.nbytes <= MAX_CACHE_BYTES:
                cache["words"] = cached_words, cached_ids
        return cached_ids.take(indices)

    def _spell(self, words: pa.Array) -> pa.BinaryArray:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.dtype))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return binary_array(
            sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
        )
