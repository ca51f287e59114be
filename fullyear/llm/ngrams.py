"""Extract n-grams of words and punctuation. Token ids are hashes, so no vocabulary is needed."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from fullyear.llm.hashing import mix
from fullyear.llm.ragged import Ragged

START, END = 0, 1

_BLANK, _WORD, _SIGN = 0, 1, 2
_BYTE_KINDS = bytes(
    (
        _SIGN
        if chr(byte) in string.punctuation + "\n"
        else _WORD if byte > ord(" ") else _BLANK
    )
    for byte in range(256)
)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return a flat token array with each text's offset into it.

    A token is an ASCII punctuation mark, a newline, or a run of other visible characters. Case is
    preserved.
    """
    text_bytes = Ragged.of_bytes(texts)
    byte_kinds = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_KINDS), np.uint8
    )
    is_boundary = np.ones(len(byte_kinds) + 1, bool)
    is_boundary[1:-1] = (byte_kinds[1:] != byte_kinds[:-1]) | (byte_kinds[1:] == _SIGN)
    is_boundary[text_bytes.offsets] = True
    runs = Ragged(text_bytes.values, np.flatnonzero(is_boundary))
    token_indices = np.flatnonzero(byte_kinds[runs.starts] != _BLANK)
    return runs.to_strings().take(token_indices), runs.starts[
        token_indices
    ].searchsorted(text_bytes.offsets)


def token_ids(texts: pa.Array) -> Ragged:
    """Return each text's tokens as 62-bit hashes of their bytes."""
    tokens, offsets = split_tokens(texts)
    encoded_tokens = tokens.dictionary_encode()
    unique_tokens = encoded_tokens.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64)
    ids = (hashes >> 2).astype(np.int64).clip(END + 1)
    return Ragged(ids[encoded_tokens.indices.to_numpy()], offsets)


def ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each token and each text's `END`, with their source row indices.

    N-grams are returned as `order` columns of token ids, newest first. Each text is left-padded
    with `START` as needed. A text without tokens produces no n-grams.
    """
    ids = token_ids(texts)
    nonempty_rows = np.flatnonzero(ids.lengths)
    ids = ids.take(nonempty_rows).ending_in(END)
    columns = [ids.values]
    for _ in range(order - 1):
        prev_ids = np.roll(columns[-1], 1)
        prev_ids[ids.starts] = START
        columns.append(prev_ids)
    return columns, nonempty_rows[ids.rows()]


def suffix_hashes(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Return 64-bit hashes of each n-gram's suffixes: the last token, the last two, and so on."""
    hashes = [mix(columns[0])]
    for ids in columns[1:]:
        hashes.append(mix(hashes[-1] ^ ids.view(np.uint64)))
    return hashes
