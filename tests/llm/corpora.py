"""Synthetic test documents and helpers for processing and comparing them."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_result, make_df
from vouchlens.specs import load_specification

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\v\f ",
    "word",
    "  Ünï cödé and wide\x85 spaces, İ K \U0001f600 梦 \x00 \x1c end.\r\n",
    "it's they'll 'd  1,234.5 <|endoftext|> \n\n\nA\nB \n C!?",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "th",
    "er",
    "an",
    "ing",
    "ou",
    "Re",
    "é",
    "ß",
    "st",
    "ble",
    "ti",
    "on",
    "a",
    "ch",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def join_with_random_whitespace(rng: random.Random, words: Iterable[str]) -> str:
    """Concatenate the words, appending random whitespace to each."""
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", "\t", "  ", " \r\n", "\v"])
        for word in words
    )


def with_edge_case_rows(texts: list[str | None]) -> list[Document]:
    """Assign random IDs and add edge-case texts, duplicate rows, and null and duplicate IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(0).sample(range(-50, 10 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[0],
        (ids[1], texts[2]),
        (None, texts[3]),
        (None, texts[3]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string").repartition(3)


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return make_df(spark, rows, **schema).repartition(3)


def write_table(folder: object, name: str, **columns: list) -> str:
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def rank_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def normalize_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_matches_sql(spark: SparkSession, query, folder: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(load_specification(query.__name__)).to_arrow_table()
    assert_same_result(query(spark, folder), expected)
