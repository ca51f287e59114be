"""Tokenization with the `tokenizers` library, and the word cache used by all encoders.

Token IDs are stored as an `array<int>` column or, if *packed*, as a binary column of little-endian
unsigned 32-bit integers. Spark can transfer and hash the packed form without per-element work.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fullyear.llm.ragged import Ragged, lengths_to_offsets, trim_heap, iter_text_slices

TOKEN_ID = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# One (row slice, token IDs) pair per block.
EncodedBlocks = Iterator[tuple[slice, Ragged]]

_CACHED_WORDS = 750_000
# Also cap the size in bytes: in languages written without spaces, a word can be a whole paragraph.
_MAX_CACHE_BYTES = 32 << 20
_NEW_WORDS_AT_ONCE = 50_000
_WORDS_PER_CALL = 128

_SPACE = 1
_NEWLINE = 2
_LETTER = 4
_STOP = 8
_VISIBLE = 16
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    Operators send the definition to their tasks, so executors do not need the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE on unmodified text, with the default regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def build_alternation_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches the longest literal, or never matches if `literals` is empty."""
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def ids_column(ids: Ragged, packed: bool) -> pa.Array:
    ids = Ragged(ids.values.astype(TOKEN_ID, copy=False).view(np.int32), ids.offsets)
    return ids.to_binary() if packed else ids.to_lists()


class WordCache:
    """Encode texts word by word, caching the token IDs of each distinct word.

    A *word* ends only where the byte-level pre-tokenizer is guaranteed to split regardless of
    context, so the result matches encoding the whole text. The cache is cleared when full.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], added_tokens: Iterable[str]
    ):
        self._encode_words = encode_words
        self._added_token = re.compile(build_alternation_pattern(added_tokens).encode())
        self._byte_kinds = bytes(map(_classify_byte, range(256)))
        self._forget()

    def encode(self, texts: pa.Array) -> EncodedBlocks:
        """Encode texts to token IDs, one block at a time."""
        for block in iter_text_slices(texts):
            trim_heap()
            yield block, self._encode_block(Ragged.of_bytes(texts[block]))

    def _encode_block(self, text: Ragged) -> Ragged:
        cache_bytes = self._words.nbytes + self._ids.values.nbytes
        if len(self._words) > _CACHED_WORDS or cache_bytes > _MAX_CACHE_BYTES:
            self._forget()
        boundaries = self._word_bounds(text)
        words = Ragged(text.values, boundaries).to_strings().dictionary_encode()
        cache_indices = self._number(words.dictionary)[words.indices.to_numpy()]
        return self._ids.take(cache_indices).joined(
            boundaries.searchsorted(text.offsets)
        )

    def _word_bounds(self, text: Ragged) -> np.ndarray:
        data = text.values.tobytes()
        byte_classes = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        current_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        next_is_visible = next_class >= _VISIBLE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = next_is_visible & (
            (current_class == _SPACE) | (current_class == _NEWLINE)
        )
        is_boundary[1:-1] |= next_is_visible & (current_class == _NEWLINE)
        is_boundary[1:-1] |= (current_class == _VISIBLE | _LETTER) & (
            next_class == _VISIBLE | _STOP
        )
        # A whitespace run is a single match before an added token and at the end of a text.
        match = self._added_token.search(data)
        while match:
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
            match = self._added_token.search(data, match.start() + 1)
        is_boundary[text.offsets - 1] = False
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _number(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        # Build the hash table on the block's words so that it does not grow with the cache.
        block_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[block_indices.drop_null().to_numpy()] = np.flatnonzero(
            block_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_words = distinct_words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        for start in range(0, len(new_words), _NEW_WORDS_AT_ONCE):
            new_ids = self._encode_words(new_words.slice(start, _NEW_WORDS_AT_ONCE))
            self._ids = self._ids.followed_by(new_ids)
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN_ID), [])


def _classify_byte(byte: int) -> int:
    if chr(byte) in string.ascii_letters:
        return _VISIBLE | _LETTER
    if chr(byte) in ".,;:!?":
        return _VISIBLE | _STOP
    if byte > ord(" ") and byte not in _WHITESPACE_LEAD_BYTES:
        return _VISIBLE
    return {" ": _SPACE, "\n": _NEWLINE}.get(chr(byte), 0)


class LibraryEncoder:
    """Encode texts with `tokenizers`, without template processing, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because each Spark task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's own word cache outlives its tokenizer, so every task would leak one in the
        # worker. Not all model types have this cache.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._cache = None
        if is_plain_byte_level(config := json.loads(tokenizer_json)):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            vocabulary = config["model"]["vocab"]
            self._token_bytes = np.zeros(
                max([*vocabulary.values(), *added_tokens.values()]) + 1, np.int64
            )
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._token_bytes[list(added_tokens.values())] = [
                len(token.encode()) for token in added_tokens
            ]
            self._cache = WordCache(self._encode_words, added_tokens)

    def encode(self, texts: pa.Array) -> EncodedBlocks:
        """Encode texts to token IDs, one block at a time."""
        if self._cache:
            return self._cache.encode(texts)
        return (
            (
                block,
                self._encode(
                    texts[block].fill_null("").to_pylist(), is_pretokenized=False
                ),
            )
            for block in iter_text_slices(texts)
        )

    def _encode_words(self, word_array: pa.Array) -> Ragged:
        """Encode words in batches, then map the tokens back to words by byte offset."""
        words = word_array.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._encode([batch], is_pretokenized=True).values for batch in batches]
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return Ragged(
            ids, byte_offsets.searchsorted(Ragged.of_bytes(word_array).offsets)
        )

    def _encode(self, inputs: list, is_pretokenized: bool) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        ids = [np.array(encoding.ids, TOKEN_ID) for encoding in encodings]
        return Ragged.of_lengths(np.concatenate(ids), list(map(len, ids)))
