"""Fuzz text handling against Python reference implementations using edge-case characters."""

import csv
import random
import re
from datetime import datetime, timezone
from itertools import groupby

import pytest

from tests.support import make_df
from vouchlens.functions.csv_text import split_fields
from vouchlens.functions.parsing import parse_timestamp
from vouchlens.functions.text import title_case
from vouchlens.sources.csv_files import read_csv, write_csv_with_null_marker


def random_texts(alphabet, count=5000, max_length=8):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def assert_matches_reference(spark, expression, reference_fn, texts):
    result_df = make_df(spark, [(text,) for text in texts], text="string").select(
        "text", expression
    )
    assert [
        (text, value)
        for text, value in result_df.collect()
        if value != reference_fn(text)
    ] == []


@pytest.mark.parametrize(
    "alphabet", ["aZéÖßİǆ中ア𐐨1 '-\né\u0301Ⅷⓐ😀§", "aAzZiI09  '-_@[`{$\\\t\n\0"]
)
def test_title_case(spark, alphabet):
    def reference_title_case(text):
        runs = (
            (is_alpha, "".join(run)) for is_alpha, run in groupby(text, str.isalpha)
        )
        return "".join(
            run[0].upper() + run[1:].lower() if is_alpha else run
            for is_alpha, run in runs
        )

    assert_matches_reference(
        spark, title_case("text"), reference_title_case, random_texts(alphabet)
    )


def test_split_fields(spark):
    def reference_split_fields(line):
        if re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', line + ","):
            return next(csv.reader([line]), None) or [""]
        return None

    assert_matches_reference(
        spark, split_fields("text"), reference_split_fields, random_texts('"",,a \\😀')
    )


def test_parse_timestamp(strained):
    def reference_parse_timestamp(text):
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            return None
        if abs(timestamp.utcoffset().total_seconds()) > 18 * 3600:
            return None
        return timestamp.astimezone(timezone.utc).replace(tzinfo=None)

    rng = random.Random(0)
    texts = [
        f"{rng.choice([0, 2, 1582, 1900, 2024, 2025, 9998]):04}-{rng.randint(0, 13):02}-"
        f"{rng.randint(0, 32):02}T{rng.randint(0, 24):02}:{rng.randint(0, 60):02}:"
        f"{rng.randint(0, 60):02}.{rng.randint(0, 10 ** rng.randint(1, 7))}"
        f"{rng.choice('+-')}{rng.randint(0, 19):02}:{rng.choice([0, 30, 59, 60]):02}"
        for _ in range(5000)
    ]
    assert_matches_reference(
        strained, parse_timestamp("text"), reference_parse_timestamp, texts
    )


def test_csv_round_trip(spark, tmp_path):
    texts = [*random_texts('",\\#\n\r\t \0a\ufeffé'), None, "null", '"null"']
    rows = list(zip(texts, reversed(texts)))
    write_csv_with_null_marker(
        make_df(spark, rows, one="string", other="string"), str(tmp_path), "null"
    )
    assert set(map(tuple, read_csv(spark, str(tmp_path), "null").collect())) == set(
        rows
    )
