"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Edge cases for word splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  spaces  before,   between and after  ",
    "no break and\x1cother\x85white space",
    "ÄÖÜ äöü ǅ İ ß ΣΑΣ J̌ é ﬁ",
    "漢字かな 😀👩‍👩‍👧 \U0001f1e6 ½ Ⅷ ٣",
    "it's 'S I'll we've they're ''s !'d x\n'm",
    "a\n\nb \n c\r\n\r\nd\n",
    "nul\x00 and\x01 ▁mark ▁ ▁▁two <s> </s> <unk>",
    "<|endoftext|>a <|endoftext|> b\n\n<|endoftext|><|startoftext|>'s <|endoftext",
    "x" * 5000,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each name, with the name as its value, and a null ``lang`` column."""
    return docs.withColumns(
        {name: F.lit(name) for name in column_names.split()}
        | {"lang": F.lit(None).cast("string")}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with enough variety to avoid accidental duplicate n-grams."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_quality_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` words that passes the quality rules."""
    return " ".join(
        "the" if i % 5 == 0 else word
        for i, word in enumerate(generate_random_words(rng, num_words))
    )


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_random_words(rng, num_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]
