import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    normalize_rows,
    random_words,
    split_words,
    write_table,
)
from vouchlens.llm.near_duplicates import group_near_duplicates
from vouchlens.llm.queries import BYTE_BPE_FILE, read_table, tokenizer_file
from vouchlens.workspace import pin


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(15)
    first, second, third, spam = (" ".join(random_words(rng, 90)) for _ in range(4))
    footer = "\nAll rights reserved"
    # The password is a dummy value for this test.
    texts = [
        first + footer,
        second + footer,
        f"{first} too",
        f"{third} password=correct-horse-9",
        "short",
        None,
    ]
    sources = [f"site{i}" for i in range(len(texts))]
    valid_texts = [" ".join(random_words(rng, 60)) for _ in range(20)]
    texts, sources = [*texts, *valid_texts, spam, *["junk"] * 30], [
        *sources,
        *["good"] * 20,
        *["spam"] * 31,
    ]
    folder = write_table(
        tmp_path,
        "documents",
        doc_id=list(range(len(texts))),
        text=texts,
        source=sources,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    pieces = corpus_pipeline.run(spark, folder).collect()
    decoded_texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert decoded_texts == {
        0: first + footer,
        1: second,
        3: f"{third} [REDACTED]",
        **dict(enumerate(valid_texts, 6)),
    }


def test_stages_preserve_input_schema_and_remove_duplicates(spark, sample):
    input_df = read_table(spark, sample).withColumns(
        {name: F.lit("mine") for name in ("kept", "given", "secrets")}
    )
    docs, results = input_df, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        results[name] = docs = pin(stage(spark, docs, sample))
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()
    assert 0.7 * input_df.count() < docs.count() < input_df.count()
    duplicates_df = group_near_duplicates(results["quality_rules"]).filter(
        "NOT is_representative"
    )
    duplicate_ids = {row.doc_id for row in duplicates_df.collect()}
    output_rows = docs.collect()
    assert len(duplicate_ids) > 20 and not duplicate_ids & {
        row.doc_id for row in output_rows
    }
    assert (
        min(len(split_words(row.text)) for row in results["near_duplicates"].collect())
        >= 50
    )


def test_removes_multiline_near_duplicates_after_line_dedup(spark, tmp_path):
    rng = random.Random(16)
    lines, other_lines = (
        [" ".join(random_words(rng, 60)) for _ in range(12)] for _ in range(2)
    )
    edited_lines = [f"{line} edited" if i % 2 else line for i, line in enumerate(lines)]
    lines_with_quote = [lines[0], *other_lines]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (lines, lines, edited_lines, lines_with_quote)
    ]
    folder = write_table(tmp_path, "documents", doc_id=[0, 1, 2, 3], text=texts)
    deduped_df = pin(
        corpus_pipeline.remove_repeated_lines(spark, read_table(spark, folder), folder)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]
    # Sharing only an ID with a duplicate in the original input does not make a row a duplicate.
    input_df = deduped_df.union(documents(spark, [(1, "unrelated")]))
    assert sorted(
        corpus_pipeline.keep_one_of_each_group(spark, input_df, folder).collect()
    ) == [
        (0, texts[0]),
        (1, "unrelated"),
        (3, "\n".join(other_lines)),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, name, stage
):
    rng = random.Random(17)
    duplicate_text, tied_id_text, null_id_text, long_text = (
        " ".join(random_words(rng, count)) for count in (60, 60, 60, 50_000)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, tied_id_text),
        (None, null_id_text),
        (None, tied_id_text),
        (2, long_text),
    ]
    rows += [(3, None), (4, "")]
    folder = write_table(
        tmp_path, "documents", **dict(zip(("doc_id", "text"), zip(*rows)))
    )
    colliding_columns = [
        "key",
        "rank",
        "row",
        "host",
        "group",
        "given",
        "kept",
        "n_dropped",
        "a.b `c`",
    ]
    docs = read_table(spark, folder).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    result_df = stage(spark, docs, folder)
    empty_df = stage(spark, docs.limit(0), folder)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
    if name == "packing":
        first_pieces = (
            result_df.filter("start = 0")
            .selectExpr("doc_id", "doc_tokens > 1")
            .collect()
        )
        assert normalize_rows(first_pieces) == normalize_rows(
            (doc_id, bool(text)) for doc_id, text in rows
        )
    else:
        dropped_indices = {
            "quality_rules": [6, 7],
            "line_dedup": [4],
            "near_duplicates": [1, 4],
        }
        expected = (
            row for i, row in enumerate(rows) if i not in dropped_indices.get(name, [])
        )
        assert result_df.dtypes == docs.dtypes
        assert normalize_rows(result_df.collect()) == normalize_rows(
            (*row, *["mine"] * 9) for row in expected
        )
