import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    ascii_lower,
    assert_matches_sql,
    documents,
    normalize_rows,
    random_words,
    rank_of,
    with_edge_case_rows,
)
from vouchlens.llm.line_dedup import drop_repeated_lines
from vouchlens.llm.queries import line_removals


def brute_force(rows, min_documents, keep_first):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ranks_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ranks_by_line[normalize_line(line)].add(rank_of(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or len(doc_ranks_by_line[normalize_line(line)]) < min_documents
            or (
                keep_first
                and rank_of(doc_id) == min(doc_ranks_by_line[normalize_line(line)])
            )
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (12, False)])
def test_matches_brute_force(strained, min_documents, keep_first):
    rng = random.Random(1)
    line_pool = [" ".join(random_words(rng, rng.randint(1, 5))) for _ in range(150)]
    line_pool += [
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "\U0001f600" * 9,
        "\U0001f600" * 10,
        " padded line",
        "",
    ]
    transforms = [str, str.upper, " {}\r".format, "\v{}\t".format]
    texts = [
        "\n".join(
            [
                "All rights reserved",
                *(rng.choice(transforms)(line) for line in rng.choices(line_pool, k=5)),
            ]
        )
        for _ in range(400)
    ]
    rows = with_edge_case_rows([*texts, "\n".join(rng.choices(line_pool, k=60_000))])
    deduped_df = drop_repeated_lines(
        documents(strained, rows), min_documents, keep_first=keep_first
    )
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force(rows, min_documents, keep_first)
    )


def test_first_document_keeps_all_occurrences_of_a_duplicate_line(spark):
    rows = [
        (2, "own line of text\n Shared Footer \nshort"),
        (1, "shared footer\nshort\nshared footer"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "dropped_lines"
    )
    assert sorted(deduped_df.collect()) == [
        (*rows[1], []),
        (2, "own line of text\nshort", [1]),
    ]


def test_query_matches_sql_spec(spark, sample):
    assert_matches_sql(spark, line_removals, sample)
