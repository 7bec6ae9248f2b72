"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
import statistics
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    normalize_rows,
    random_words,
    with_edge_case_rows,
)
from tests.support import make_df, read_rows
from vouchlens.llm.queries import secret_findings
from vouchlens.llm.randomness import ENCODINGS, score_randomness
from vouchlens.llm.secret_scan import calibrate_cutoffs, find_secrets, redact_secrets

NAMES = "password|passwd|secret|token|api_?key"
PATTERNS = {
    "assign": (
        rf"""(?ia)({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NAME_PARTS = (
    "Get Set User Name Http Proxy Cache Value Index Build Query Json File Lock Map Key"
)


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_randomness_test(token):
    """Return a token's encoding and combined p-value using the textbook test formulas."""
    encoding, alphabet = next(
        item for item in ENCODINGS.items() if set(token) <= set(item[1])
    )

    def get_char_class(symbol):
        if encoding in ("lower", "upper"):
            return symbol.lower() in "aeiou"
        return symbol.islower(), symbol.isupper()

    def normal_tail(z_score):
        return math.erfc(z_score / math.sqrt(2)) / 2

    def chi_squared_tail(statistic, dof):
        variance = 2 / 9 / dof
        return normal_tail(
            (np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
        )

    def pearson_chi2(groups):
        expected = [n * len(group) / len(alphabet) for group in groups]
        return sum(
            (sum(map(token.count, g)) - e) ** 2 / e for g, e in zip(groups, expected)
        )

    def get_frequency_rank(letter):
        return "etaoinsrhldcumfpgwybvkxjqz".index(letter.lower())

    def standardize_rank(symbol, order=alphabet.index):
        ranks = range(
            len(members := sorted(classes[get_char_class(symbol)], key=order))
        )
        return (members.index(symbol) - statistics.mean(ranks)) / statistics.pstdev(
            ranks
        )

    n = len(token)
    classes = {
        key: list(group)
        for key, group in groupby(sorted(alphabet, key=get_char_class), get_char_class)
    }
    counts = [sum(map(token.count, members)) for members in classes.values()]
    sum_squares, sum_cubes = (sum(count**power for count in counts) for power in (2, 3))
    excess_runs = len(list(groupby(token, get_char_class))) - (n + 1 - sum_squares / n)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    correlation = sum(
        standardize_rank(left) * standardize_rank(right)
        for left, right in pairwise(token)
    )
    class_chi2 = pearson_chi2(classes.values())
    expected_letters = n * sum(map(str.isalpha, alphabet)) / len(alphabet)
    trend = -sum(
        standardize_rank(char, get_frequency_rank) for char in token if char.isalpha()
    ) / math.sqrt(expected_letters)
    p_values = [
        chi_squared_tail(class_chi2, len(classes) - 1),
        normal_tail(trend),
        chi_squared_tail(
            pearson_chi2(alphabet) - class_chi2 - trend**2,
            len(alphabet) - len(classes) - 1,
        ),
        2 * normal_tail(abs(excess_runs) / math.sqrt(variance)) if variance else 1,
        2 * normal_tail(abs(correlation) / math.sqrt(n - 1)),
    ]
    half_fisher_stat = -sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return encoding, math.exp(-half_fisher_stat) * sum(
        half_fisher_stat**k / math.factorial(k) for k in range(5)
    )


def scan_texts(spark, texts, **options):
    return find_secrets(documents(spark, enumerate(texts)), **options).orderBy("doc_id")


def test_patterns_and_redaction_match_brute_force(spark):
    rng = random.Random(5)
    parts = [
        "token",
        "API_key",
        "PassWd",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f600",
        "é",
    ]
    parts += [
        "secret=",
        "AKIA",
        "AKIA0123456789ABC",
        "D",
        "abcdef01",
        "2345678",
        "9",
        "x-y_z.",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(600)]
    rows = with_edge_case_rows(
        [*texts, "é 0123456789abcdef " * 20_000, "Zx9" * 100_000]
    )
    findings_df = find_secrets(documents(spark, rows)).withColumn(
        "before", F.col("text")
    )
    results = redact_secrets(findings_df).collect()
    assert normalize_rows(
        (row.doc_id, row.before) for row in results
    ) == normalize_rows(rows)
    for row in results:
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == brute_force(row.before)
        masked = list(row.before or "")
        for _, start, end in row.secrets:
            masked[start:end] = "\1" * (end - start)
        assert row.text == (row.before and re.sub("\1+", "[REDACTED]", "".join(masked)))


def test_random_strings_have_expected_encoding_and_roughly_uniform_p_values(spark):
    rng = random.Random(6)
    samples = [
        (name, "".join(rng.choices(alphabet, k=48)))
        for name, alphabet in ENCODINGS.items()
        for _ in range(600)
    ]
    tokens_df = make_df(spark, samples, name="string", token="string")
    results = tokens_df.select(
        "name", F.inline(F.array(score_randomness(F.col("token"))))
    ).collect()
    for name in ENCODINGS:
        p_values = np.array(
            [row.p_value for row in results if row.name == row.encoding == name]
        )
        assert len(p_values) > 400
        assert np.mean(p_values < 0.01) < 0.03
        assert np.mean(p_values < 0.5) == pytest.approx(0.5, abs=0.1)


def test_p_values_match_reference_implementation(spark):
    rng = random.Random(10)
    tokens = [
        "".join(rng.choices(alphabet[: rng.choice([12, 64])], k=length))
        for alphabet in ENCODINGS.values()
        for length in (8, 20, 21, 32, 64, 300) * 4
    ]
    tokens += ["internationalization", "GetUserNameFromHttpProxy", "a1" * 12, "z" * 20]
    tokens_df = make_df(spark, zip(tokens), token="string")
    for row in tokens_df.select(
        "token", F.inline(F.array(score_randomness(F.col("token"))))
    ).collect():
        encoding, p_value = reference_randomness_test(row.token)
        assert (row.encoding, row.p_value) == (
            encoding,
            pytest.approx(p_value, abs=1e-5),
        )


@pytest.mark.parametrize(
    ("setting", "encoding", "length"),
    [
        ("demo_live_{}", "base62", 24),
        ("https://hooks.example.test/services/team/v2/{}", "base62", 24),
        ("/var/lib/app/tokens/{}/current_version", "base64url", 32),
        ("see {} there", "lower", 40),
    ],
)
def test_detects_embedded_and_letters_only_keys(spark, setting, encoding, length):
    rng = random.Random(11)
    start = setting.index("{}")
    keys = ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(200)]
    parts = "the member station report internal number relation house order material".split()
    words = ["".join(rng.choices(parts, k=14))[:length] for _ in range(200)]
    findings = [
        row.secrets
        for row in scan_texts(spark, map(setting.format, keys + words)).collect()
    ]
    overlap_lengths = [
        sum(min(span.end, start + length) - max(span.start, start) for span in spans)
        for spans in findings[:200]
    ]
    assert sum(overlap >= 20 for overlap in overlap_lengths) >= 0.95 * len(keys)
    assert sum(map(bool, findings[200:])) <= 0.05 * sum(map(bool, findings))


def test_min_key_length_is_configurable(spark):
    texts = ["key xK9vQ2mZ7rTb4W"]
    assert not scan_texts(spark, texts).first().secrets
    assert scan_texts(spark, texts, min_length=12).first().secrets == [
        ("random", 4, 18)
    ]


def test_detects_keys_of_unknown_format_and_ignores_benign_tokens(spark):
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=40))
        for name in ("base32", "base62", "base64") * 50
    ]
    benign_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/lib/python3/site-packages/numpy",
        "a1a1a1a1a1a1z1a1a1a1a1a1a1z1a1a1a1",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "the-quick-brown-fox-jumps-over",
        " ".join(random_words(rng, 2000)),
    ]
    findings = [
        row.secrets
        for row in scan_texts(
            spark, [f"é {token} é" for token in keys + benign_tokens]
        ).collect()
    ]
    assert sum(("random", 2, 42) in spans for spans in findings) >= 0.98 * len(keys)
    assert not any(findings[len(keys) :])


def test_many_key_like_identifiers_raise_cutoff_only_for_their_length(spark):
    rng = random.Random(8)
    # Append a digit so the identifiers are assigned the same encoding as the keys.
    identifiers = {
        "".join(rng.choices(NAME_PARTS.split(), k=7))[:21] + "2" for _ in range(3000)
    }
    keys = {
        "".join(rng.choices(ENCODINGS["base62"], k=length)) for length in (22, 40) * 300
    }
    tokens = sorted(identifiers | keys)
    cutoffs = calibrate_cutoffs(documents(spark, enumerate(tokens)), 0.05)
    assert cutoffs["base62:8"] > cutoffs["base62:10"] == 0.001
    flagged = {row.text for row in scan_texts(spark, tokens).collect() if row.secrets}
    flagged_without_fdr = {
        row.text
        for row in scan_texts(spark, tokens, false_discovery_rate=1).collect()
        if row.secrets
    }
    assert (
        len(flagged & identifiers)
        <= 0.05 * len(flagged)
        < len(flagged_without_fdr & identifiers) / 9
    )
    assert len(flagged & keys) >= 0.8 * len(keys)


def test_query_hashes_and_counts_pattern_matches(spark, sample):
    rows_by_id = {row.doc_id: row for row in secret_findings(spark, sample).collect()}
    for document in read_rows(sample, "documents"):
        row, spans = rows_by_id[document["doc_id"]], brute_force(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
