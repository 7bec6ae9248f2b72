import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpora import (
    documents,
    normalize_rows,
    random_words,
    join_with_random_whitespace,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, read_rows
from vouchlens.llm.queries import PIECE_MODEL_FILE, piece_encodings, tokenizer_file
from vouchlens.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from vouchlens.llm.suffix_array import find_occurrences


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL_FILE)


def make_model_variant(model_file, variant):
    """Serialize the model with modified settings. The unigram variant gets synthetic scores."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    if variant == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -4 - piece_id % 97 / 16
    model.normalizer_spec.add_dummy_prefix = variant != "no prefix"
    model.normalizer_spec.remove_extra_whitespaces = variant == "tidy spaces"
    model.trainer_spec.byte_fallback = variant != "no bytes"
    return model.SerializeToString()


def test_finds_all_occurrences():
    rng = np.random.default_rng(0)
    text = rng.choice(4, 3000, p=[0.04, 0.66, 0.2, 0.1])
    patterns = rng.choice([1, 1, 1, 2, 3, 9], (300, 40)) * (
        np.arange(40) < rng.integers(0, 9, (300, 1))
    )
    expected = [
        (start, row)
        for row, pattern in enumerate(
            bytes(np.trim_zeros(row).tolist()) for row in patterns
        )
        for start in range(len(text))
        if pattern and bytes(text[start : start + 8].tolist()).startswith(pattern)
    ]
    assert sorted(zip(*find_occurrences(text, patterns))) == sorted(expected)


@pytest.mark.parametrize("variant", ["as it is", "unigram", "no prefix", "tidy spaces"])
def test_encode_and_decode_match_sentencepiece(model_file, variant):
    model_proto = make_model_variant(model_file, variant)
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    rng = random.Random(11)
    parts = [reference.id_to_piece(rng.randrange(32_000)) for _ in range(300)]
    parts += [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "-",
        "=",
        "a",
        "\x00",
        "\U0001fae0",
        "▁",
    ] * 20
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert model.decode(encoded).cast(pa.string()).to_pylist() == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    rng = random.Random(12)
    long_texts = [
        "a" * 200_001,
        " " * 50_003,
        "".join(random_words(rng, 9000)),
        join_with_random_whitespace(rng, random_words(rng, 100_000)),
    ]
    rows = with_edge_case_rows(long_texts)
    encoded_df = encode_pieces(documents(spark, rows), model_file)
    results = encoded_df.withColumn(
        "decoded", decode_pieces(F.col("ids"), model_file)
    ).collect()
    assert normalize_rows((row.doc_id, row.text) for row in results) == normalize_rows(
        rows
    )
    reference = SentencePieceProcessor(model_file=model_file)
    assert all(
        row.decoded == (row.text or "") and row.ids == reference.encode(row.decoded)
        for row in results
    )


def test_decodes_edge_case_ids(spark, model_file):
    rows = [(None,), ([],), ([1, 264, 2],), ([264, None, 10**6, -1],), ([3 + 0xC3],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = [
        row[0]
        for row in ids_df.select(decode_pieces(F.col("ids"), model_file)).collect()
    ]
    assert decoded == [None, "", "a", "a" + " ⁇ " * 3, "�"]


def test_rejects_model_without_byte_fallback(spark, model_file, tmp_path):
    (tmp_path / "model").write_bytes(make_model_variant(model_file, "no bytes"))
    with pytest.raises(ValueError, match="byte fallback"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_query_encodes_sample_once_and_matches_sentencepiece(spark, sample, model_file):
    encodings_df = piece_encodings(spark, sample)
    assert get_physical_plan(encodings_df).count("encode(") == 1
    reference = SentencePieceProcessor(model_file=model_file)
    expected = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_rows(sample, "documents")
    }
    assert {
        row.doc_id: row.ids for row in encodings_df.collect() if row.round_trips
    } == expected
