import random

import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    normalize_rows,
    random_words,
    rank_of,
    join_with_random_whitespace,
    with_edge_case_rows,
    split_words,
)
from tests.support import losing_shuffle_output
from vouchlens.llm.queries import passage_removals
from vouchlens.llm.substring_dedup import drop_repeated_passages


def brute_force(rows, window):
    def iter_windows(words):
        return (
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        )

    first_seen_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank_of(row[0])):
        words, removed = split_words(text), set()
        for pos, passage in enumerate(iter_windows(words)):
            if first_seen_rank.setdefault(passage, rank_of(doc_id)) < rank_of(doc_id):
                removed.update(range(pos, pos + window))
        yield doc_id, len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("window", [50, 12, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, 80, 300)
    ]
    texts = []
    for _ in range(150):
        passage = rng.choice(passages)
        excerpt = passage[rng.choice([0, rng.randrange(len(passage))]) :]
        texts.append(
            join_with_random_whitespace(
                rng,
                random_words(rng, rng.randint(0, 60))
                + excerpt
                + random_words(rng, rng.randint(0, 9)),
            )
        )
    texts += [" ".join(rng.choices("01", weights=(9, 1), k=300)) for _ in range(30)]
    texts += ["la " * 70, "la " * 50_000, " ".join(random_words(rng, 70) * 2)]
    rows = with_edge_case_rows(
        [*texts, " ".join(random_words(rng, 40_000) + passages[-1])]
    )
    # Use small Arrow batches so rows with the same minimizer span multiple batches.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    deduped_rows = drop_repeated_passages(documents(session, rows), window).collect()
    actual = [
        (row.doc_id, row.n_removed, split_words(row.text)) for row in deduped_rows
    ]
    assert normalize_rows(actual) == normalize_rows(brute_force(rows, window))


def test_merges_removed_spans_and_preserves_other_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "x\ty a b\nc d e\nz  b c d"), (4, None)]
    deduped_df = drop_repeated_passages(documents(spark, rows), window=3)
    actual = sorted(deduped_df.select("doc_id", "text", "removed_spans").collect())
    assert actual[2:] == [(3, "x\ty\nz", [(2, 7), (8, 11)]), (4, None, [])]


def test_query_matches_sql_despite_lost_shuffle_output(spark, sample):
    with losing_shuffle_output(spark, every=1.2):
        assert_matches_sql(spark, passage_removals, sample)
