"""Byte-level language identification for whole texts and for spans within them.

Each text is split into consecutive windows without truncation, and a bidirectional recurrent
network labels every byte within its window. Prediction needs no shuffle and depends only on the
text: duplicate rows get identical results, and an empty input gives an empty output. All other
columns pass through, except that a column with the same name as an output column is overwritten.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from fullyear.llm import gru
from fullyear.llm.ragged import Ragged, rechunk_columns, lengths_to_offsets, run_offsets
from fullyear.llm.tables import (
    ColumnStream,
    map_arrow_column,
    text_or_empty,
    row_struct,
)
from fullyear.operators.joins import join_lookup
from fullyear.workspace import materialize, get_materialized_size

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_DOCUMENT = 8
# Inference batch size; a larger batch would not fit in a CPU core's cache.
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageIdentifier:
    """Sorted language labels and the trained network, which is None without training data."""

    languages: tuple[str, ...]
    network: gru.Network | None


def fit_language_identifier(
    labelled_df: DataFrame,
    max_windows: int = 20_000,
    n_units: int = 16,
    n_steps: int = 300,
) -> LanguageIdentifier:
    """Train a model on `text` and `lang`, skipping rows with no language or no letters.

    Args:
        labelled_df: The training data.
        max_windows: The maximum number of training windows collected to the driver. Windows are
            sampled from any position in any text, balanced across languages.
        n_units: The hidden state size per direction. Increase it for dozens of languages.
        n_steps: The number of gradient steps.
    """
    sample = _sample_windows(labelled_df, max_windows).toArrow()
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(Ragged.of_bytes(sample["window"]))
    network = gru.train(windows, labels, len(languages), n_units, n_steps)
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and `score`: the language with the highest mean probability over all bytes.

    Ties go to the first language in sort order. Null texts and texts without letters get `und`
    with score 0, as do all texts if the model has no languages.
    """
    return documents.withColumn("lang_pred", _prediction_column(model)).withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageIdentifier, least_score: float = 0.5
) -> DataFrame:
    """Keep rows identified with a score of at least `least_score`, filling in any null `lang`."""
    scored = documents.select(
        row_struct(documents).alias("row"), _prediction_column(model).alias("found")
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "found.lang"))
    is_confident = (col("found.score") >= least_score) & (col("found.score") > 0)
    return scored.where(is_confident).select(filled_row.alias("row")).select("row.*")


def language_spans(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `spans`: the runs of UTF-8 bytes with the same most probable language, in order."""

    def predict_span_batches(columns: ColumnStream) -> ColumnStream:
        return (
            _predict_spans(model, Ragged.of_bytes(texts))
            for texts in rechunk_columns(columns)
        )

    schema = "array<struct<start: bigint, end: bigint, lang: string>>"
    spans = (
        map_arrow_column(predict_span_batches, text_or_empty(), schema)
        if model.languages
        else array().cast(schema)
    )
    return documents.withColumn("spans", spans)


def _sample_windows(labelled_df: DataFrame, max_windows: int) -> DataFrame:
    """Sample windows by text hash, so partitioning has no effect and duplicates count once."""
    labelled_df = labelled_df.select(col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    language_counts = materialize(labelled_df.groupBy("lang").count())
    windows_per_language = max_windows / max(
        get_materialized_size(language_counts).n_rows, 1
    )
    content = text_or_empty().cast("binary")
    texts = labelled_df.where(text_or_empty().rlike(_LETTER_PATTERN)).select(
        "lang", content.alias("content"), xxhash64(content).alias("seed")
    )

    def uniform(salt: str) -> Column:
        return pmod(xxhash64("seed", "draw", lit(salt)), 1 << 53) / (1 << 53)

    # A window's expected rank within its language. The rank filter deliberately oversamples.
    rank = uniform("rank") * col("count") * _WINDOWS_PER_DOCUMENT
    n_starts = greatest(length("content") - WINDOW_BYTES + 1, lit(1))
    window = substring(
        "content", (uniform("start") * n_starts).cast("int") + 1, WINDOW_BYTES
    )
    return (
        join_lookup(texts, language_counts, ["lang"])
        .withColumn("draw", explode(lit(list(range(_WINDOWS_PER_DOCUMENT)))))
        .where(rank < max(4 * windows_per_language, _WINDOWS_PER_DOCUMENT))
        .groupBy("lang", window.alias("window"))
        .agg(F.min(rank).alias("rank"))
        .orderBy("rank", "lang")
        .limit(max_windows)
    )


def _split_into_windows(text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with their source row indices."""
    n_windows = -(-text_bytes.lengths // WINDOW_BYTES)
    windows = np.full((n_windows.sum(), WINDOW_BYTES), gru.PAD, np.uint8)
    for row, first_window in enumerate(lengths_to_offsets(n_windows)[:-1]):
        content = text_bytes[row]
        windows[first_window:].ravel()[: len(content)] = content
    return windows, np.repeat(np.arange(len(text_bytes)), n_windows)


def _predict_probabilities(
    model: LanguageIdentifier, text_bytes: Ragged
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's row indices and probabilities, shaped (position, language, window)."""
    windows, rows = _split_into_windows(text_bytes)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        yield rows[batch], gru.position_probabilities(model.network, windows[batch])


def _prediction_column(model: LanguageIdentifier) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))

    def predict(columns: ColumnStream) -> ColumnStream:
        for texts in rechunk_columns(columns):
            text_bytes = Ragged.of_bytes(texts)
            probability_sums = np.zeros((len(text_bytes), len(model.languages)))
            for rows, probabilities in _predict_probabilities(model, text_bytes):
                np.add.at(probability_sums, rows, probabilities.sum(axis=0).T)
            best_lang = pa.array(model.languages).take(probability_sums.argmax(axis=1))
            score = (probability_sums.max(axis=1) / text_bytes.lengths.clip(1)).clip(
                0, 1
            )
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            fields = [
                pc.if_else(has_letter, best_lang, UNDETERMINED),
                pc.if_else(has_letter, score, 0.0),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang", "score"])

    return map_arrow_column(predict, text_or_empty(), "lang string, score double")


def _predict_spans(model: LanguageIdentifier, text_bytes: Ragged) -> pa.Array:
    labels = [np.empty(0, np.int64)]
    for _, probabilities in _predict_probabilities(model, text_bytes):
        labels.append(probabilities.argmax(axis=1).T[probabilities.any(axis=1).T])
    labels = np.concatenate(labels)
    rows = text_bytes.rows()
    span_offsets = run_offsets(rows, labels)
    text_starts = text_bytes.starts[rows[span_offsets[:-1]]]
    languages = pa.array(model.languages).take(labels[span_offsets[:-1]])
    spans = pa.StructArray.from_arrays(
        [span_offsets[:-1] - text_starts, span_offsets[1:] - text_starts, languages],
        ["start", "end", "lang"],
    )
    return pa.ListArray.from_arrays(
        span_offsets.searchsorted(text_bytes.offsets).astype(np.int32), spans
    )
