"""Statistical tests of whether a string is uniformly random over its encoding's alphabet."""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.llm.expressions import indices, let

# Each alphabet is ordered by symbol value. A string is assigned the first encoding that matches.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "letters": string.ascii_uppercase + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# Single-case letter alphabets are split into vowels and consonants, which alternate in words.
_LETTER_CLASSES = ("(?i)[aeiou]", "(?i)[b-df-hj-np-tv-z]", "[^a-zA-Z]")
# Letters in ascending order of frequency in English and most other Latin-script text.
_LETTERS_BY_FREQUENCY = "zqjxkvbywgpfmucdlhrsnioate"
# Normal tail approximation: the density times this polynomial (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def score_randomness(padded_token: Column) -> Column:
    """Return a token's ``encoding`` and a ``p_value`` for uniform randomness in that encoding.

    P-values are uniform on [0, 1] for random strings and small for words, names and counters. The
    tests measure independent properties, so they can be combined with Fisher's method. Three are
    components of the alphabet's chi-squared statistic: character class frequencies (e.g. lowercase,
    uppercase, other), bias towards common letters within a class, and the residual. The other two
    are a runs test on classes and a serial correlation test on symbols. Both fields are null if no
    encoding matches. Tokens must have at least three symbols, excluding padding.
    """
    token = F.rtrim(padded_token, F.lit("="))

    def sum_surprisals(
        encoding: Column, values: Column, classes: Column, counts: Column
    ) -> Column:
        num_classes = F.size(F.array_remove(encoding.shares, 0.0))
        class_chi2 = _class_chi_squared(counts, encoding.shares)
        frequency_z = _letter_frequency_z_score(values, encoding.commonness)
        residual_chi2 = (
            _symbol_chi_squared(values, encoding.size) - class_chi2 - frequency_z**2
        )
        return (
            _surprisal(_chi_squared_tail(class_chi2, num_classes - 1))
            + _surprisal(_normal_upper_tail(frequency_z))
            + _surprisal(
                _chi_squared_tail(residual_chi2, encoding.size - num_classes - 1)
            )
            + _surprisal(_runs_test(classes, counts))
            + _surprisal(_serial_correlation(values, encoding.scores))
        )

    def score_token(encoding: Column) -> Column:
        def score_classes(values: Column, classes: Column) -> Column:
            counts_expr = F.array(
                *(_count_occurrences(classes, index) for index in range(len(_CLASSES)))
            )
            return let(
                counts_expr,
                lambda counts: sum_surprisals(encoding, values, classes, counts),
            )

        def score_values(values: Column) -> Column:
            classes_expr = F.transform(
                values, lambda value: F.element_at(encoding.classes, value)
            )
            return let(classes_expr, lambda classes: score_classes(values, classes))

        symbols = F.split(token, "")
        total = let(
            F.transform(symbols, lambda symbol: F.instr(encoding.alphabet, symbol)),
            score_values,
        )
        combined_p = let(
            total, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6 + x**4 / 24)
        )
        p_value = F.when(encoding.isNotNull(), combined_p)
        return F.struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(_infer_encoding(token), score_token)


def _infer_encoding(token: Column) -> Column:
    """Return the first matching encoding, with its class ``shares`` and three per-symbol arrays.

    The arrays hold each symbol's class and its rank within that class by alphabet order
    (``scores``) and by frequency (``commonness``). Both ranks have mean 0 per class and variance 1.
    """
    branches = []
    for name, alphabet in ENCODINGS.items():
        patterns = (
            _LETTER_CLASSES if alphabet.lower() == string.ascii_lowercase else _CLASSES
        )
        classes = [re.findall(pattern, alphabet) for pattern in patterns]
        letter_fraction = sum(map(str.isalpha, alphabet)) / len(alphabet)
        symbol_features = {}
        for class_id, members in enumerate(classes):
            by_frequency = sorted(
                members, key=lambda symbol: _LETTERS_BY_FREQUENCY.find(symbol.lower())
            )
            for symbol in members:
                frequency_score = (
                    symbol.isalpha()
                    * _standardized_rank(symbol, by_frequency)
                    / letter_fraction**0.5
                )
                symbol_features[symbol] = (
                    class_id,
                    _standardized_rank(symbol, members),
                    frequency_score,
                )
        class_ids, scores, frequency_scores = map(
            _double_array, zip(*map(symbol_features.get, alphabet))
        )
        encoding_struct = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(len(alphabet)).alias("size"),
            _double_array([len(members) / len(alphabet) for members in classes]).alias(
                "shares"
            ),
            class_ids.cast("array<int>").alias("classes"),
            scores.alias("scores"),
            frequency_scores.alias("commonness"),
        )
        branches.append(
            F.when(~token.rlike(f"[^{re.escape(alphabet)}]"), encoding_struct)
        )
    return F.coalesce(*branches)


def _standardized_rank(symbol: str, members: Sequence[str]) -> float:
    """Return a symbol's index in ``members``, standardized to mean 0 and variance 1."""
    return (members.index(symbol) - (len(members) - 1) / 2) / (
        (len(members) ** 2 - 1) / 12
    ) ** 0.5


def _letter_frequency_z_score(values: Column, frequency_scores: Column) -> Column:
    """Return a z-score measuring the bias towards common letters."""
    symbol_scores = F.transform(
        values, lambda value: F.element_at(frequency_scores, value)
    )
    return _array_sum(symbol_scores) / F.sqrt(F.size(values))


def _class_chi_squared(counts: Column, proportions: Column) -> Column:
    """Return Pearson's chi-squared statistic for the character class counts."""
    length = _array_sum(counts)
    terms = F.zip_with(
        counts, proportions, lambda count, p: F.try_divide(count**2, p * length)
    )
    return _array_sum(F.array_compact(terms)) - length


def _symbol_chi_squared(values: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared statistic for the individual symbol counts."""
    squared_counts = F.transform(
        F.array_distinct(values), lambda value: _count_occurrences(values, value) ** 2
    )
    return _array_sum(squared_counts) * alphabet_size / F.size(values) - F.size(values)


def _count_occurrences(values: Column, value: Column | int) -> Column:
    return F.size(values) - F.size(F.array_remove(values, value))


def _runs_test(classes: Column, counts: Column) -> Column:
    """Return the p-value of the Wald-Wolfowitz runs test, conditional on the class counts."""
    n, squares, cubes = (_sum_of_powers(counts, power) for power in (1, 2, 3))
    runs = F.size(
        F.filter(
            classes, lambda class_id, i: ~class_id.eqNullSafe(F.get(classes, i - 1))
        )
    )
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    return _two_sided_p_value(
        (runs - (n + 1 - squares / n)) / F.sqrt(F.greatest(variance, F.lit(1e-9)))
    )


def _serial_correlation(values: Column, scores: Column) -> Column:
    """Return the p-value for lag-1 serial correlation of the symbol scores."""
    num_pairs = F.size(values) - 1

    def lag_product(i: Column) -> Column:
        return F.element_at(scores, values[i]) * F.element_at(scores, values[i + 1])

    return _two_sided_p_value(
        _array_sum(F.transform(indices(num_pairs), lag_product)) / F.sqrt(num_pairs)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        coefficients = _double_array(_TAIL_COEFFICIENTS[::-1])
        polynomial = F.aggregate(
            coefficients, F.lit(0.0), lambda acc, coef: (acc + coef) * t
        )
        tail_probability = polynomial * F.exp(-z * z / 2) / math.sqrt(math.tau)
        return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, approximate_tail)


def _two_sided_p_value(z_score: Column) -> Column:
    return 2 * _normal_upper_tail(F.abs(z_score))


def _surprisal(p_value: Column) -> Column:
    return -F.log(F.greatest(p_value, F.lit(1e-300)))


def _double_array(values: Sequence[float]) -> Column:
    literals = ", ".join(f"{value}D" for value in values)
    return F.expr(f"array({literals})")


def _sum_of_powers(values: Column, power: int) -> Column:
    return _array_sum(F.transform(values, lambda value: value**power))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
