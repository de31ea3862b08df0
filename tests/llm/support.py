"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "ONE",
    "ÉCOLE École école İstanbul",
    "no break and wide space\x1f \x85 here",
    "星 \U0001f600 \x00 é <|endoftext|> </s> it's  two   spaces \n\n end ",
]

_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is"]
_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "pra",
    "ste",
    "vi",
    "zo",
    "dun",
    "fel",
    "gor",
]


def generate_words(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate synthetic words mixed with English function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def create_df(spark, rows, **schema: str) -> DataFrame:
    """Create a DataFrame from tuples with the given Arrow types, coalesced to at most three partitions."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    table = pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(schema.items(), columns)
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_df(spark, rows, doc_id="int64", text="string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
