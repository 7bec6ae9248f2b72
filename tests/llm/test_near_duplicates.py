import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ascii_lower,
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
from vouchlens.llm import jaccard_join, shingle_sets
from vouchlens.llm.near_duplicates import group_near_duplicates
from vouchlens.llm.parcels import pack_records, unpack_records
from vouchlens.llm.prefix_signatures import compute_signatures
from vouchlens.llm.queries import near_duplicate_groups


def brute_force(rows, percent, width):
    """Return each row's ID, shingle count, component ID and degree, plus the component count."""
    shingles = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({" ".join(words[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component), key=rank_of) for component in components
    ]
    expected = [
        (row[0], len(shingles[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]
    return expected, len(set(map(min, components)))


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], random_words(rng, 1)]
        )
    return words


def make_edge_case_texts(rng):
    """Generate groups on both sides of the threshold, an edit chain, templates and short texts."""
    texts = []
    for length, n_copies in ((12, 15), (30, 25), (70, 40), (150, 120), (400, 20)):
        base_words = random_words(rng, length)
        max_edits = length // 30 + 2
        texts += [
            edited(rng, base_words, rng.randint(max_edits // 2, max_edits))
            for _ in range(n_copies)
        ]
    revision = random_words(rng, 100)
    texts += [revision := edited(rng, revision, 2) for _ in range(40)]
    template_parts = [random_words(rng, 25) for _ in range(7)]
    texts += [
        sum(sorted(rng.sample(template_parts, 5)), [])
        + random_words(rng, rng.randint(0, 25))
        for _ in range(80)
    ]
    texts += [random_words(rng, 60)] * 150 + [
        rng.choices("ab", k=rng.randint(1, 9)) for _ in range(60)
    ]
    long_doc = random_words(rng, 30_000)
    texts += [long_doc, edited(rng, long_doc, 700), long_doc[:22_000]]
    return [
        rng.choice([str, str, ascii_lower])(join_with_random_whitespace(rng, words))
        for words in texts
    ]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (90, 2)])
def test_matches_brute_force_across_many_buckets_and_blocks(
    strained, monkeypatch, percent, width
):
    monkeypatch.setattr(shingle_sets, "_TEXT_BYTES_PER_BUCKET", 100_000)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 4000)
    rows = with_edge_case_rows(make_edge_case_texts(random.Random(percent)))
    docs = documents(strained, rows)
    grouped_rows = group_near_duplicates(
        docs, percent, width, count_links=True
    ).collect()
    expected, n_components = brute_force(rows, percent, width)
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.n_links)
        for row in grouped_rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    representatives = [row for row in grouped_rows if row.is_representative]
    assert len(representatives) == n_components and all(
        row.doc_id == row.component_id for row in representatives
    )


def test_link_count_includes_exact_and_near_duplicates_but_not_transitive_matches(
    spark,
):
    words = [f"w{i}" for i in range(124)]
    first, middle, last = (
        " ".join(words[start : start + 104]) for start in (0, 10, 20)
    )
    rows = enumerate([first, first, first, middle, last, "", "", None])
    docs = documents(spark, rows).selectExpr(
        "*", "'mine' AS copies", "'mine' AS n_links"
    )
    grouped_rows = (
        group_near_duplicates(docs, count_links=True).orderBy("doc_id").collect()
    )
    assert [row.n_links for row in grouped_rows] == [3, 3, 3, 4, 1, 0, 0, 0]
    assert [row.component_id for row in grouped_rows] == [0, 0, 0, 0, 0, 5, 6, 7]
    assert {row.copies for row in grouped_rows} == {"mine"}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(1000)]
    rows = enumerate(
        map(" ".join, [words[:404], words[:304], words[500:904], words[500:803]])
    )
    grouped_df = group_near_duplicates(documents(spark, rows))
    assert sorted(grouped_df.select("doc_id", "component_id").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(n, 100) for n in (33, 50, 70, 75, 90, 100)]
)
def test_sets_at_threshold_share_a_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        overlap = math.ceil(threshold * union_size)
        tokens = rng.integers(-(2**63), 2**63, union_size)
        levels = np.sort(rng.integers(rng.integers(2, 13), 13, union_size))
        # The unshared tokens are mostly the rarest, which is the worst case for prefix filtering.
        jitter = rng.normal(0, rng.choice([0, 30]), union_size)
        unshared_indices = np.argsort(np.arange(union_size) + jitter)[
            : union_size - overlap
        ]
        subsets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in np.split(
                unshared_indices, [rng.integers(len(unshared_indices) + 1)]
            )
        ]
        a, b = (
            compute_signatures(tokens[subset], levels[subset], len(subset), threshold)
            for subset in subsets
        )
        assert (
            max(min(a[signature], b[signature]) for signature in a.keys() & b.keys())
            >= overlap
        )


def test_frequent_tokens_are_indexed_only_in_combination():
    tokens = np.random.default_rng(0).integers(0, 2**63, 200)
    rare_signatures, frequent_signatures = (
        compute_signatures(tokens, np.full(200, level), 200, Fraction(3, 4))
        for level in (2, 9)
    )
    assert list(rare_signatures) == tokens[:51].tolist()
    assert frequent_signatures and not frequent_signatures.keys() & set(tokens.tolist())


@pytest.mark.parametrize(
    ("count", "buckets"), [(0, 3), (5000, 1), (5000, 70), (5000, 10**9)]
)
def test_packed_records_round_trip_in_the_correct_buckets(count, buckets):
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, count)
    records = np.rec.fromarrays(
        [shingles, np.arange(count, dtype=np.int16)], names="shingle,key"
    )
    packed = pa.table(pack_records(records, shingles % buckets))
    assert sorted(unpack_records(packed, records.dtype).tolist()) == sorted(
        records.tolist()
    )
    for i, bucket in enumerate(packed["bucket"].to_pylist()[:70]):
        assert (
            unpack_records(packed.slice(i, 1), records.dtype)["shingle"] % buckets
            == bucket
        ).all()


def test_query_matches_sql_spec_despite_lost_shuffle_output(spark, sample):
    with losing_shuffle_output(spark, every=1.2):
        assert_matches_sql(spark, near_duplicate_groups, sample)
