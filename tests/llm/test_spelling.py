import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, normalize_rows
from tests.support import make_df
from vouchlens.llm import spelling
from vouchlens.llm.edit_scan import SortedWords
from vouchlens.llm.spelling import group_spellings, extract_words


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        left != right
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force(counts, min_length, min_count, min_ratio):
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    preferred_forms = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-vocab[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and vocab[best] >= min_ratio * vocab[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return normalize_rows(
        (
            word,
            preferred_forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            vocab.get(preferred_forms[word]),
        )
        for word, n in vocab.items()
    )


def make_occurrences_df(spark, counts):
    counts_df = make_df(spark, [*counts.items(), (None, 9)], word="string", times="int")
    return counts_df.select(
        "word", F.explode(F.array_repeat(F.lit(0), "times")).alias("n")
    )


def random_words(rng, count, alphabet, max_length):
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    }


def test_scan_finds_exactly_the_words_one_edit_apart_within_each_block():
    rng = random.Random(1)
    blocks = [
        sorted(random_words(rng, size, "abé\U0001f600", 6)) for size in (1, 300, 2, 150)
    ]
    words = [word for block in blocks for word in block]
    block_ids = [block_id for block_id, block in enumerate(blocks) for _ in block]
    sorted_words = SortedWords(
        pa.array(words), np.array([len(block) for block in blocks])
    )
    matches = sorted_words.scan(np.arange(len(words)))
    assert sorted(zip(matches.queries, matches.words, matches.is_extension)) == [
        (i, j, words[j][:-1] == words[i])
        for i, j in product(range(len(words)), repeat=2)
        if block_ids[i] == block_ids[j] and is_one_edit_apart(words[i], words[j])
    ]


def test_scan_reuses_edit_distance_rows_and_prunes_non_matching_ranges():
    words = ["stem" * 10 + "".join(suffix) for suffix in product("abcd", repeat=7)]
    matches = SortedWords(pa.array(words), np.array([len(words)])).scan(
        np.array([9999])
    )
    assert len(matches.words) == 21
    assert matches.rows_computed < len(words) / 10


@pytest.mark.parametrize(("list_letters", "min_length"), [(1 << 16, 4), (12, 1)])
def test_groups_match_brute_force_across_block_sizes(
    strained, monkeypatch, list_letters, min_length
):
    monkeypatch.setattr(spelling, "_LIST_LETTERS", list_letters)
    rng = random.Random(2)
    words = random_words(rng, 900, "aab\uff5e\U0001f600", 8)
    words |= {f"stem{suffix}" for suffix in random_words(rng, 400, "abc", 5)}
    counts = {word: rng.choice([1, 2, 2, 2, 4, 4, 9, 20]) for word in sorted(words)}
    session = strained.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    actual = group_spellings(
        make_occurrences_df(session, counts), min_length, 2, 2
    ).collect()
    assert normalize_rows(actual) == brute_force(counts, min_length, 2, 2)
    assert any(row.form not in (None, row.root) for row in actual)


def test_skewed_prefix_is_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_LIST_LETTERS", 200)
    words = ["common" + "".join(suffix) for suffix in product("abc", repeat=6)]
    vocab_df = make_df(spark, [(word, 5) for word in words], word="string", n="bigint")
    blocks = spelling._build_candidate_blocks(vocab_df, 6).groupBy(
        "head", "tail", "width"
    )
    assert max(row[-1] for row in blocks.agg(F.sum(F.length("core"))).collect()) <= 200


def test_handles_edge_case_texts_ties_long_words_and_column_collisions(spark):
    long_word = "ab" * 100_000
    counts = Counter({"Colour": 5, "colourS": 25, "coloura": 25, "Élégant": 5})
    counts.update(
        {"élégant": 24, "rarely": 4, "short": 30, long_word: 25, long_word[1:]: 5}
    )
    texts = [*EDGE_CASE_TEXTS, *(f"{word}, 1" * n for word, n in counts.items())]
    colliding_columns = [
        "word",
        "n",
        "head",
        "tail",
        "width",
        "core",
        "form",
        "a.b `c`",
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    words_df = extract_words(
        docs_df.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
    )
    assert normalize_rows(group_spellings(words_df).collect()) == normalize_rows(
        [
            ("colour", "coloura", "coloura", 5, 2, 25),
            ("coloura", None, "coloura", 25, 2, None),
            ("colours", None, "colours", 25, 2, None),
            ("Élégant", None, "Élégant", 5, 1, None),
            ("élégant", None, "élégant", 24, 1, None),
            (long_word, None, long_word, 25, 1, None),
            (long_word[1:], long_word, long_word, 5, 1, 25),
        ]
    )


def test_empty_input_returns_empty_result(spark):
    groups_df = group_spellings(extract_words(documents(spark, [])))
    assert groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert groups_df.isEmpty()
