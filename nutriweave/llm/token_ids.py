"""Encode text with a `tokenizers` file, caching the token ids of each distinct word per task."""

from __future__ import annotations

import json
import os
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nutriweave.llm.batches import as_binary, as_ragged, lengths_to_offsets

_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_STRING = 256
_BOUNDARY_CHARS = "\n!,.:;?"


class WordEncoder:
    """Caching encoder whose output matches tokenizing whole texts without adding special tokens.

    Only byte-level tokenizers with the default split pattern are known to encode each word
    independently. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and extra threads would use additional memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _encodes_words_independently(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        if not self._splits_words:
            return self._ask_tokenizer(texts).to_pylist()
        data, text_offsets = as_ragged(texts, np.uint8)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_binary(data, boundaries).view(pa.string()).dictionary_encode()
        ids, offsets = as_ragged(
            self._ids_of(words.dictionary).take(words.indices), np.uint32
        )
        return as_binary(
            ids, offsets[np.searchsorted(boundaries, text_offsets)]
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the batch and probe it with the cached words to keep it small.
        batch_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words for much faster encoding, then split the ids by byte offset."""
        data, offsets = as_ragged(words, np.uint8)
        is_chunk_start = ~_find_word_boundaries(data)[offsets]
        is_chunk_start[::_WORDS_PER_STRING] = True
        chunks = as_binary(data, offsets[is_chunk_start]).view(pa.string())
        ids, _ = as_ragged(self._ask_tokenizer(chunks), np.uint32)
        return as_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_tokenizer(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = (np.array(encode([text])[0].ids, "<u4") for text in texts.to_pylist())
        return pa.array([text_ids.tobytes() for text_ids in ids], pa.binary())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens have one character per byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        lengths = np.array([len(token or "") for token in tokens])
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    if None in map(tokenizer.token_to_id, ByteLevel.alphabet()):
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return expected_config.items() <= pre_tokenizer_config.items() and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(f" {_BOUNDARY_CHARS}")
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the split pattern always starts a new word.

    A boundary is a space after a non-whitespace character, or a punctuation mark or newline after
    an ASCII letter. Two-byte characters from U+00C0 and three-byte characters from U+4000 onward
    are never whitespace.
    """
    ends_non_space = data - ord("!") < 94
    ends_non_space[1:] |= data[:-1] >= 0xC3
    ends_non_space[2:] |= data[:-2] >= 0xE4
    is_letter = (data | 0x20) - ord("a") < 26
    is_punct = reduce(np.logical_or, (data == ord(char) for char in _BOUNDARY_CHARS))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ends_non_space[:-1] | is_punct[
        1:
    ] & is_letter[:-1]
    return is_boundary
