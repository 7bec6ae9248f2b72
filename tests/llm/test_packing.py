import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    normalize_rows,
    random_words,
    join_with_random_whitespace,
    with_edge_case_rows,
)
from tests.support import read_rows
from vouchlens.llm import packing
from vouchlens.llm.byte_bpe import encode_texts
from vouchlens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from vouchlens.llm.queries import BYTE_BPE_FILE, packed_pieces, tokenizer_file


def reference_token_ids(texts, tokenizer_name=BYTE_BPE_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_pieces(rows, capacity):
    for (doc_id, _), encoded in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        token_ids = np.array([*encoded, 0], "<u4")
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + capacity
            ].tobytes()


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoding_distinct_fragments_matches_full_text_tokenization(name):
    rng = random.Random(9)
    fragments = [
        *"ab Z\n\n  .,!'s1é×ß\t\r  \x85\x1c梦",
        "'ll",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert encode_texts(pa.array(texts), tokenizer).to_pylist() == reference_token_ids(
        texts, name
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_assigns_each_piece_to_best_fit_sequence(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    free_space = {}
    for i in np.argsort([-length for length in lengths], kind="stable"):
        best_fit_space = min(
            (space for space in free_space.values() if space >= lengths[i]),
            default=capacity,
        )
        assert (
            free_space.get(sequence_ids[i], capacity)
            == best_fit_space
            == capacity - offsets[i]
        )
        free_space[sequence_ids[i]] = best_fit_space - lengths[i]


def test_packs_each_token_once_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "_GROUP_BYTES", 50_000)
    rng = random.Random(10)
    lengths = [rng.randint(1, 60) for _ in range(300)] + [30_000]
    rows = with_edge_case_rows(
        [
            join_with_random_whitespace(rng, random_words(rng, length))
            for length in lengths
        ]
    )
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(BYTE_BPE_FILE), capacity=96
    )
    pieces = packed_df.collect()
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    ]
    assert normalize_rows(actual) == normalize_rows(expected_pieces(rows, 96))
    assert max(get_sequence_lengths(pieces).values()) == 96

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 96).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids.startswith(piece.ids, 4 * piece.offset)
        assert piece.offset in sequence.offsets

    docs = documents(spark, rows[:300])
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_file(BYTE_BPE_FILE))
        for df in (docs, docs.repartition(7))
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


@pytest.mark.parametrize(
    ("text", "padded"), [("a b c", [64, 275, 269, 0]), ("a b", [64, 275, 0, 9, 9, 9])]
)
def test_sequence_is_padded_unless_length_is_a_power_of_two(spark, text, padded):
    pieces_df = pack_documents(
        documents(spark, [(1, text)]), tokenizer_file(BYTE_BPE_FILE), capacity=6
    )
    sequence = assemble_sequences(pieces_df, 6, pad_id=9).first()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == padded


def test_query_packs_sample_with_low_padding_overhead(spark, sample):
    pieces = packed_pieces(spark, sample).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [
        (*piece[:3], zlib.crc32(piece[3])) for piece in expected_pieces(rows, 1024)
    ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ]
    assert sorted(actual) == sorted(expected)
    lengths = get_sequence_lengths(pieces).values()
    assert max(lengths) <= 1024 and sum(lengths) >= 0.99 * 1024 * len(lengths)
