"""Byte-level BPE encoding and decoding that matches the output of `tokenizers`.

Rows are processed independently, without a shuffle: duplicate rows get identical results and empty
input gives empty output. Input columns pass through unless an output column has the same name.
Null and empty texts both encode to an empty id sequence. Text is never truncated.
"""

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from pyspark.sql.types import BinaryType
from tokenizers import Regex, pre_tokenizers

from fullyear.llm.merge_tree import MergeTable
from fullyear.llm.ragged import Ragged, iter_block_slices
from fullyear.llm.tables import ColumnStream, map_arrow_column, text_or_empty
from fullyear.llm.tokenizing import (
    TOKEN_ID,
    EncodedBlocks,
    WordCache,
    build_alternation_pattern,
    ids_column,
    ids_type,
    is_plain_byte_level,
    read_tokenizer,
)

# Byte-level pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def encode(
    documents: DataFrame, tokenizer_path: str | None = None, packed: bool = False
) -> DataFrame:
    """Add a `token_ids` column. Added tokens such as `<|endoftext|>` encode to their own ids.

    Args:
        documents: DataFrame with a `text` column.
        tokenizer_path: Path to a byte-level BPE definition in the `tokenizers` JSON format.
        packed: Whether to pack the ids into one binary value instead of an array.
    """
    definition = _broadcast_tokenizer(documents, tokenizer_path)

    def encode_batches(columns: ColumnStream) -> ColumnStream:
        codec = BytePairCodec(definition.value)
        return (
            ids_column(ids, packed)
            for texts in columns
            for _, ids in codec.encode(texts)
        )

    return documents.withColumn(
        "token_ids", map_arrow_column(encode_batches, text_or_empty(), ids_type(packed))
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode array or packed `token_ids` into a `decoded` text column.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    definition = _broadcast_tokenizer(encoded, tokenizer_path)
    packed = isinstance(encoded.schema["token_ids"].dataType, BinaryType)

    def decode_batches(columns: ColumnStream) -> ColumnStream:
        codec = BytePairCodec(definition.value)
        for column in columns:
            ids = (
                Ragged.of_bytes(column, TOKEN_ID) if packed else Ragged.of_lists(column)
            )
            for block in iter_block_slices(ids.lengths * TOKEN_ID.itemsize):
                yield codec.decode(ids.take(np.arange(block.start, block.stop)))

    ids = col("token_ids") if packed else array_compact("token_ids")
    return encoded.withColumn(
        "decoded", map_arrow_column(decode_batches, ids, "string")
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str | None = None, packed: bool = False
) -> DataFrame:
    """Run `decode(encode(documents))` in one step to avoid routing the ids through the JVM."""
    definition = _broadcast_tokenizer(documents, tokenizer_path)

    def round_trip_batches(columns: ColumnStream) -> ColumnStream:
        codec = BytePairCodec(definition.value)
        for texts in columns:
            for _, ids in codec.encode(texts):
                fields = [ids_column(ids, packed), codec.decode(ids)]
                yield pa.StructArray.from_arrays(fields, ["ids", "text"])

    result = map_arrow_column(
        round_trip_batches, text_or_empty(), f"ids {ids_type(packed)}, text string"
    )
    return documents.withColumn("token_ids", result).withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.text")}
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str | None) -> Broadcast:
    definition = read_tokenizer(tokenizer_path)
    if not is_plain_byte_level(json.loads(definition)):
        raise ValueError("The tokenizer must be plain byte-level BPE")
    return df.sparkSession.sparkContext.broadcast(definition)


class BytePairCodec:
    """Encodes and decodes blocks of texts within one task."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_token = regex.compile(f"({build_alternation_pattern(self._added)})")
        self._piece = regex.compile(_SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(_SPLIT_PATTERN), "isolated")
        self._cache = WordCache(self._encode_words, self._added)

        alphabet = _byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet], TOKEN_ID)
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._unknown = max(id_to_bytes) + 1
        self._spellings = Ragged.of_bytes(
            pa.array(map(id_to_bytes.get, range(self._unknown + 1)))
        )

    def encode(self, texts: pa.Array) -> EncodedBlocks:
        return self._cache.encode(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        is_known = (ids.values >= 0) & (ids.values < self._unknown)
        token_bytes = self._spellings.take(
            np.where(is_known, ids.values, self._unknown)
        )
        texts = token_bytes.joined(ids.offsets).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _encode_words(self, column: pa.Array) -> Ragged:
        words = column.to_numpy(zero_copy_only=False).tolist()
        split = (
            self._split_at_added
            if self._added_token.search("".join(words))
            else self._split
        )
        pieces = [piece for word in words for piece in split(word)]
        piece_bytes = Ragged.of_bytes(pa.array(pieces, pa.large_string()))
        ids = self._merges.merge(
            Ragged(self._byte_ids[piece_bytes.values], piece_bytes.offsets)
        )
        if added_rows := [
            row for row, piece in enumerate(pieces) if piece in self._added
        ]:
            added_ids = np.array(
                [self._added[pieces[row]] for row in added_rows], TOKEN_ID
            )
            rows = np.arange(len(pieces))
            rows[added_rows] = len(pieces) + np.arange(len(added_rows))
            ids = ids.followed_by(
                Ragged(added_ids, np.arange(len(added_rows) + 1))
            ).take(rows)
        return ids.joined(
            piece_bytes.offsets.searchsorted(Ragged.of_bytes(column).offsets)
        )

    def _split(self, word: str) -> list[str]:
        if word.isprintable():
            return self._piece.findall(word)
        # Regex engines disagree on recently added Unicode characters, so defer to `tokenizers`.
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]

    def _split_at_added(self, word: str) -> list[str]:
        """Split on added tokens first, then pre-tokenize the text between them."""
        return [
            piece
            for part in self._added_token.split(word)
            for piece in ([part] if part in self._added else self._split(part))
        ]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used by byte-level vocabularies.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]
