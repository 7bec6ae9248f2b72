import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    normalize_rows,
    random_words,
    join_with_random_whitespace,
    with_edge_case_rows,
    split_words,
    write_table,
)
from tests.support import make_df, get_physical_plan, read_rows
from vouchlens.llm.quality import (
    extract_domain,
    drop_low_quality,
    evaluate_hosts,
    evaluate_quality,
)
from vouchlens.llm.queries import quality_verdicts, read_table

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    vocabularies = [
        ["a", "b", "#", "<é>"],
        random_words(rng, 8),
        random_words(rng, 500),
    ]
    texts = [
        join_with_random_whitespace(
            rng, rng.choices(rng.choice(vocabularies), k=rng.randint(0, 120))
        )
        for _ in range(200)
    ]
    texts += [
        "a a a a",
        "x\nx\nx \n \n \nX",
        "la " * 100_000,
        join_with_random_whitespace(rng, random_words(rng, 100_000)),
    ]
    rows = with_edge_case_rows(texts)
    metrics_df = evaluate_quality(documents(spark, rows), F.lit(None)).select(
        "doc_id", *MEASURES
    )
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert normalize_rows(metrics_df.collect()) == normalize_rows(expected)


def test_drops_good_pages_from_bad_hosts_but_not_from_small_or_null_hosts(strained):
    rng = random.Random(3)
    page_counts = {f"fine{i}": (27, 3) for i in range(30)}
    page_counts |= {
        "huge": (540, 60),
        "spam": (10, 90),
        "unlucky": (1, 2),
        None: (5, 45),
    }
    pages = [
        (" ".join(random_words(rng, 60)) if i < n_good else "buy now", host)
        for host, (n_good, n_bad) in page_counts.items()
        for i in range(n_good + n_bad)
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = make_df(strained, rows, doc_id="bigint", text="string", source="string")
    for filtered_df in (
        evaluate_quality(docs_df).filter("kept"),
        drop_low_quality(docs_df),
    ):
        actual_counts = Counter(row.source for row in filtered_df.collect())
        assert actual_counts == {
            host: n_good for host, (n_good, _) in page_counts.items() if host != "spam"
        }


def test_text_is_not_shuffled_when_hosts_can_be_broadcast(spark, sample):
    docs_df = read_table(spark, sample)
    for result_df in (evaluate_quality(docs_df), drop_low_quality(docs_df)):
        assert "Exchange hashpartitioning" not in get_physical_plan(result_df)


@pytest.mark.parametrize("junk", [49, 51, 99])
def test_host_without_failures_is_accepted_regardless_of_global_failure_rate(
    spark, junk
):
    good_text = " ".join(f"word{i}" for i in range(60))
    pages_df = documents(
        spark, enumerate(["buy now"] * junk + [good_text] * (100 - junk))
    )
    assert (
        evaluate_quality(pages_df, host="doc_id").filter("kept").count() == 100 - junk
    )


@pytest.mark.parametrize("shape", [(1, 2), (2, 1)])
def test_query_matches_reference_prior_and_verdicts(spark, tmp_path, shape):
    rng = random.Random(9)
    good_text = " ".join(f"word{i}" for i in range(60))
    failure_probs = [rng.betavariate(*shape) for _ in range(80)]
    failures_by_host = [
        [rng.random() < prob for _ in range(rng.randint(1, 40))]
        for prob in failure_probs
    ]
    rates = [statistics.mean(map(float, pages)) for pages in failures_by_host]
    mean = statistics.mean(rates)
    noise = statistics.mean(1 / len(pages) for pages in failures_by_host)
    prior_weight = (1 - noise) / (
        statistics.variance(rates) / (mean * (1 - mean)) - noise
    ) - 1
    prior_weight, expected = max(prior_weight, 2), []
    for pages in failures_by_host:
        alpha = mean * prior_weight + pages.count(True)
        beta = (1 - mean) * prior_weight + pages.count(False)
        rate = alpha / (alpha + beta)
        stddev = (alpha * beta / (alpha + beta + 1)) ** 0.5 / (alpha + beta)
        rejected = statistics.NormalDist(rate, stddev).cdf(max(0.5, mean)) < 0.05
        expected += [
            (pytest.approx(rate), rejected, not (failed or rejected))
            for failed in pages
        ]
    data_dir = write_table(
        tmp_path,
        "documents",
        doc_id=list(range(len(expected))),
        text=[
            "buy now" if failed else good_text
            for pages in failures_by_host
            for failed in pages
        ],
        source=[
            f"https://host{host}.test/"
            for host, pages in enumerate(failures_by_host)
            for _ in pages
        ],
    )
    verdicts_df = quality_verdicts(spark, data_dir).orderBy("doc_id")
    assert (
        verdicts_df.select("host_failure_rate", "host_rejected", "kept").collect()
        == expected
    )
    assert {rejected for _, rejected, _ in expected} == {True, False}


def test_recovers_prior_from_simulated_hosts(spark):
    rng = random.Random(4)
    rates = [rng.betavariate(2, 8) for _ in range(2000)]
    pages = [
        (str(host), rng.random() < rate)
        for host, rate in enumerate(rates)
        for _ in range(5 + host % 30)
    ]
    pages_df = make_df(
        spark, [*pages, *[("probe", True)] * 10], host="string", failed="boolean"
    )
    verdicts_df = evaluate_hosts(
        pages_df.selectExpr("host", "array_repeat('x', int(failed)) AS failed_rules"),
        0.5,
    )
    probe = verdicts_df.filter("host = 'probe'").first()
    assert probe.host_failure_rate == pytest.approx(12 / 20, abs=0.03)


def test_reports_failed_rules_by_name(spark):
    words = [f"word{i}" for i in range(60)]
    texts = [
        " ".join(words),
        " ".join(words[:49]),
        " ".join(words * 2),
        " ".join(word + "#" for word in words),
        "\nagain\n".join(words) + "\nagain" * 4,
        " ".join(word * 4 for word in words),
    ]
    verdicts_df = evaluate_quality(
        documents(spark, enumerate(texts)), F.lit(None)
    ).orderBy("doc_id")
    assert [",".join(row.failed_rules) for row in verdicts_df.collect()] == [
        "",
        "too_short",
        "repetitive",
        "symbols",
        "duplicate_lines",
        "word_length",
    ]


def test_extracts_normalized_domain(spark):
    urls_df = make_df(
        spark, [("https://WWW.Example.org:80/a?b",), ("Src 1",), (None,)], url="string"
    )
    assert [
        row[0] for row in urls_df.select(extract_domain(F.col("url"))).collect()
    ] == [
        "example.org",
        "src 1",
        None,
    ]


def test_query_computes_sample_metrics_and_keeps_clean_documents(spark, sample):
    rows_by_id = {row.doc_id: row for row in quality_verdicts(spark, sample).collect()}
    for row in read_rows(sample, "documents"):
        assert tuple(
            rows_by_id[row["doc_id"]][name] for name in MEASURES
        ) == brute_force(row["text"])
    clean_rows = [
        rows_by_id[row["doc_id"]]
        for row in read_rows(sample, "labels")
        if row["quality"]
    ]
    assert all(row.kept != row.base_failed for row in clean_rows)
