"""Synthetic texts and document DataFrames for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya".split(),
    "bb": "ber ung sch ein lich ät ver zu".split(),
    "cc": "ло ви ста ра не да ко ми".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "it's  they'll\r\n\r\nWE'RE   here ",
    "trailing blanks  ",
    "a\n\n<|endoftext|> b <|endoftext|><|endoftext|>c <|endoftext",
    "no\u00a0break \u2003wide\u3000 \u0085next\x1c \x00nul",
    "é 漢字かな 🙂👍🏽 \u0558's ١٢٣ ½ \ufffd",
    "3.14159, 1,000,000; x=y!?",
    "ab" * 3000,
    "." * 700 + " " * 300 + "end",
]


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_sentences: int, lang: str = "aa") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 12), lang))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add string columns that hold their own names, to test for column name collisions."""
    return df.withColumns({name: lit(name) for name in names})
