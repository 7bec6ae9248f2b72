"""Unsupervised estimation of record linkage weights for each phone and name agreement pattern.

A matching value is weaker evidence the more other people (``rivals``) share it, as with a front
desk phone. Each pattern therefore has match log-odds of
``strength + per_letter * letters - discount * ln(rivals)``.

Matching names on the same phone use fixed weights based on the probability of a coincidental
match, which depends only on their shared ``letters``. IDs are unreliable for these pairs, since
these are the people who change IDs. Weights for weaker patterns, such as a phone-only match, are
fitted from IDs: the closer a pattern's ID match rate is to that of pairs with the same name and
phone, the higher its match probability.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vouchlens.operators.frames import constant_frame
from vouchlens.schemas import Schema

_EVIDENCE_SCHEMA: Schema = {
    "phones": "string",
    "names": "string",
    "pairs": "bigint",
    "kept_id": "bigint",
    "strength": "double",
    "discount": "double",
    "per_letter": "double",
}
# Each shared letter halves the odds of a coincidence. Names above this cap are likely pasted text.
_MAX_LETTERS = 16
# Even the shortest name is one of hundreds. Fuzzy matches are discounted more: similar names chain
# transitively, so every pair of names on the phone is a potential false positive.
_AGREEMENT_PRIORS = {
    ("same", "same"): (math.log(200), 1.0, math.log(2)),
    ("same", "close"): (0.5, 2.0, math.log(2)),
}
# Prior means and standard deviations of (strength, discount) for the weaker patterns.
_SKEPTICAL_PRIOR = (-2.0, 2.0)
_PRIOR_STDDEVS = (1.5, 0.5)


def fit_match_weights(pairs: DataFrame) -> DataFrame:
    """Return one row of match weights per (``phones``, ``names``) agreement pattern."""
    # Four bins per doubling of rivals limit the collect to a few thousand rows at any input size.
    log_rivals_bin = F.expr("round(4 * log2(rivals)) / 4 * ln(2) AS crowding")
    count_exprs = (
        "count(*) AS pairs",
        "count(kept_id) AS known",
        "count_if(kept_id) AS kept",
    )
    bins = (
        pairs.groupBy("phones", "names", log_rivals_bin)
        .agg(*map(F.expr, count_exprs))
        .collect()
    )
    bins_by_pattern: dict[tuple[str, str], list[Row]] = {}
    for row in sorted(bins):
        bins_by_pattern.setdefault((row.phones, row.names), []).append(row)
    exact_bins = bins_by_pattern.get(("same", "same"), [])
    id_match_rate = (_sum_field(exact_bins, "kept") + 1) / (
        _sum_field(exact_bins, "known") + 2
    )
    weight_rows = []
    for pattern, rows in bins_by_pattern.items():
        weights = _AGREEMENT_PRIORS.get(pattern) or (
            *_grid_search_weights(rows, id_match_rate),
            0.0,
        )
        weight_rows.append(
            (*pattern, _sum_field(rows, "pairs"), _sum_field(rows, "kept"), *weights)
        )
    return constant_frame(pairs.sparkSession, weight_rows, _EVIDENCE_SCHEMA)


def match_probability() -> Column:
    """Return the match probability of a pair that has been joined to its pattern's weights."""
    return F.expr(
        "1 / (1 + exp(discount * ln(rivals) - strength - per_letter * letters))"
    )


def shared_letters(left_col: str, right_col: str) -> Column:
    """Count the distinct letters two names share, in bytes so that larger scripts weigh more."""
    left, right = (
        F.regexp_extract_all(col, F.lit(r"\pL"), 0) for col in (left_col, right_col)
    )
    shared_bytes = F.octet_length(F.concat_ws("", F.array_intersect(left, right)))
    return F.least(shared_bytes, F.lit(_MAX_LETTERS))


def max_candidates_for_fuzzy_match(min_confidence: float) -> float:
    """Return the maximum ``rivals`` at which a fuzzy name match can reach ``min_confidence``."""
    strength, discount, per_letter = _AGREEMENT_PRIORS["same", "close"]
    max_odds = math.exp(strength + per_letter * _MAX_LETTERS)
    return (
        (max_odds * (1 / min_confidence - 1)) ** (1 / discount)
        if min_confidence
        else math.inf
    )


def _grid_search_weights(bins: list[Row], id_match_rate: float) -> tuple[float, float]:
    """Grid-search the maximum a posteriori strength and discount, given the ID match counts."""
    grid = strength, discount = np.meshgrid(
        np.linspace(-12, 14, 261), np.linspace(0, 6, 121)
    )
    prior = zip(grid, _SKEPTICAL_PRIOR, _PRIOR_STDDEVS)
    log_posterior = (
        -sum(((value - mean) / stddev) ** 2 for value, mean, stddev in prior) / 2
    )
    for row in bins:
        p_same_id = id_match_rate / (1 + np.exp(discount * row.crowding - strength))
        log_posterior += row.kept * np.log(p_same_id) + (
            row.known - row.kept
        ) * np.log1p(-p_same_id)
    return float(strength.flat[log_posterior.argmax()]), float(
        discount.flat[log_posterior.argmax()]
    )


def _sum_field(rows: list[Row], field: str) -> int:
    return sum(row[field] for row in rows)
