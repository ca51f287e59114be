r"""Format conversations as training text, with spans marking where the loss is computed.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. To prevent marker injection, an extra
backslash is inserted between any `<` and `|` separated only by zero or more backslashes. All other
text is unchanged.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from fullyear.llm.ragged import (
    Ragged,
    iter_block_slices,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from fullyear.llm.tables import BatchStream, text_or_empty
from fullyear.operators.joins import join_lookup
from fullyear.operators.ordering import running_totals
from fullyear.workspace import materialize, get_materialized_size

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.S
)
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_SCHEMA = """
    conv_id bigint, part bigint, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>
"""


def format_chats(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one text per conversation.

    A conversation larger than `part_bytes` is split at turn boundaries into rows of about that
    size, built by separate tasks. Concatenating their texts in `part` order gives the full text.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Text is
    never truncated. Other columns are ignored, and empty input gives empty output.

    Returns:
        `conv_id`, `part` (ascending from 0), `n_turns`, `text` and `loss_spans`: the half-open
        code point ranges covering the escaped text of turns whose role is in `loss_roles`.
    """
    marker_bytes = len(TURN_START + ROLE_END + TURN_END)
    turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn(
        "n_bytes",
        octet_length("text").cast("long") + octet_length("role") + marker_bytes,
    )
    loss_role_list = list(loss_roles)

    def format_batches(batches: BatchStream) -> BatchStream:
        for batch in batches:
            for block in iter_block_slices(batch["n_bytes"].to_numpy()):
                yield _format_chat_batch(batch[block], loss_role_list)

    return (
        _with_part(turns, part_bytes)
        .groupBy("chat", "part")
        .agg(
            sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .select("chat.conv_id", "part", "n_bytes", "turns.role", "turns.text")
        .mapInArrow(format_batches, _SCHEMA)
    )


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original (role, text) pairs."""
    return [
        (_unescape_role(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the marker escaping applied to the text of a formatted turn."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Escape markers, backslashes and newlines in roles. A raw newline would end the header."""
    return _escape(
        pc.replace_substring(pc.replace_substring(roles, "\\", r"\\"), "\n", r"\n")
    )


def _unescape_role(role: str) -> str:
    return re.sub(
        r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], unescape(role)
    )


def _with_part(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add a `part` column that splits conversations into chunks of about `part_bytes`.

    The running total is distributed across tasks and computed only for oversized conversations.
    """
    chat_sizes = turns.groupBy("chat").agg(F.sum("n_bytes").alias("total"))
    oversized = materialize(chat_sizes.where(col("total") > part_bytes).select("chat"))
    turns = turns.withColumn("part", lit(0).cast("bigint"))
    if not get_materialized_size(oversized).n_rows:
        return turns
    long_chats, short_chats = (
        join_lookup(turns, oversized, ["chat"], how) for how in ("semi", "anti")
    )
    split_chats = running_totals(
        long_chats, ["chat"], _TURN_SORT_COLUMNS, ["n_bytes"]
    ).withColumn("part", expr(f"(n_bytes_running - n_bytes) div {part_bytes}"))
    return short_chats.unionByName(split_chats.select(*turns.columns))


def _format_chat_batch(chats: pa.RecordBatch, loss_roles: list[str]) -> pa.RecordBatch:
    """Format all turns of a batch into one buffer, with one vectorized copy per segment column."""
    chat_offsets = list_offsets(chats["role"])
    roles = chats["role"].flatten()
    columns = [
        pa.repeat(TURN_START, len(roles)),
        _escape_roles(roles),
        pa.repeat(ROLE_END, len(roles)),
        contents := _escape(chats["text"].flatten()),
        pa.repeat(TURN_END, len(roles)),
    ]
    segments = [Ragged.of_bytes(column) for column in columns]
    byte_offsets = lengths_to_offsets(
        np.column_stack([segment.lengths for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i : -1 : len(segments)], segment.lengths)] = (
            segment.values
        )
    text_offsets = byte_offsets[chat_offsets * len(segments)].astype(np.int32)

    turn_offsets = lengths_to_offsets(
        sum(pc.utf8_length(column).to_numpy() for column in columns)
    )
    chat_starts = np.repeat(turn_offsets[chat_offsets[:-1]], np.diff(chat_offsets))
    ends = turn_offsets[1:] - chat_starts - len(TURN_END)
    starts = ends - pc.utf8_length(contents).to_numpy()
    loss_mask = pc.is_in(roles, pa.array(loss_roles, roles.type)).to_numpy(
        zero_copy_only=False
    )
    spans = pa.StructArray.from_arrays(
        [starts[loss_mask], ends[loss_mask]], ["start", "end"]
    )
    span_offsets = lengths_to_offsets(loss_mask)[chat_offsets].astype(np.int32)
    return pa.record_batch(
        {
            "conv_id": chats["conv_id"],
            "part": chats["part"],
            "n_turns": np.diff(chat_offsets),
            "text": pa.StringArray.from_buffers(
                len(chats), pa.py_buffer(text_offsets), buffer
            ),
            "loss_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
