"""Document-level and host-level quality filtering. No Python code runs on the executors.

If most of a host's pages fail the rules, its remaining pages are rejected too. Each host's failure
rate is first shrunk towards the mean across hosts, so a few bad pages do not disqualify a small
host. A host is rejected only if the lower credible bound of its rate exceeds both the limit and
that mean, so failures on other hosts cannot disqualify it either.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.basic import as_column
from vouchlens.llm.corpus import (
    settle,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from vouchlens.llm.expressions import indices, split_words
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.sizing import ensure_parallelism

SYMBOLS = "[#*$%&|<>]"
_REPEAT_WIDTH = 3
# Keep the prior at least as strong as a uniform prior, but weak enough for a host to outweigh.
_LEAST_PRIOR_WEIGHT = 2.0
_MOST_PRIOR_WEIGHT = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words covered by trigrams that occur more than once."""
    max_symbol_percent: int = 10
    """Maximum number of symbols per hundred words."""
    max_duplicate_line_percent: int = 50
    """Maximum percentage of non-blank lines that duplicate an earlier line."""
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5
    host_confidence: float = 0.95
    """Required confidence that a host's failure rate exceeds the limit and the mean across hosts."""


def evaluate_quality(
    docs_df: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics, failed rules, host results and a ``kept`` flag to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank),
    ``n_dup_lines`` and ``n_repeat_words``. ``base_failed`` flags text that is too short (including
    null or empty) or too repetitive; ``failed_rules`` lists every failed rule. A document is kept
    if it passes all rules and ``host_rejected`` is false. Documents with a null host are evaluated
    individually and have a null ``host_failure_rate``. Duplicate rows each count towards their
    host, and texts are never truncated.

    Rows are materialized with their metrics, and only the host results are joined back. If
    ``keep_text`` is false, the text is dropped from both the output and the materialized copy.
    """
    row = F.struct("*") if keep_text else F.struct("*").dropFields("text")
    checked_df = settle(
        _apply_quality_rules(docs_df, row, host, rules), has_texts=keep_text
    )
    host_results_df = evaluate_hosts(
        checked_df, rules.max_host_failure_rate, rules.host_confidence
    )
    host_lookup_df = host_results_df.select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    evaluated_df = lookup_join(
        checked_df, host_lookup_df, ["host"], spread_by=["key"]
    ).withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }
    )
    temp_col = unique_column_name(docs_df, "findings")
    results_struct = F.struct(*evaluated_df.drop("row", "key", "host").columns).alias(
        temp_col
    )
    return with_struct_fields(
        evaluated_df.select("row.*", results_struct), F.col(temp_col)
    ).drop(temp_col)


def drop_low_quality(
    docs_df: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with their original columns.

    Only rejected hosts are joined, so no text is shuffled as long as they can be broadcast.
    """
    passes_rules = F.size("failed_rules") == 0
    checked_df = _apply_quality_rules(docs_df, F.struct("*"), host, rules)
    checked_df = settle(
        checked_df.withColumn("row", F.when(passes_rules, F.col("row"))), has_texts=True
    )
    host_results_df = evaluate_hosts(
        checked_df, rules.max_host_failure_rate, rules.host_confidence
    )
    rejected_hosts_df = settle(host_results_df.filter("host_rejected").select("host"))
    valid_df = checked_df.filter(passes_rules)
    return lookup_join(
        valid_df, rejected_hosts_df, ["host"], spread_by=["key"], how="left_anti"
    ).select("row.*")


def evaluate_hosts(
    checked_df: DataFrame,
    max_failure_rate: float,
    confidence: float = QualityRules.host_confidence,
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed rate and a rejection flag.

    Only a host's own failures can raise its rate above the prior, so one with none always passes.
    """
    host_counts_df = settle(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(size(failed_rules) > 0) AS failures"),
        )
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts_df)
    posterior_weight = F.col("documents") + prior_weight
    posterior_mean = (F.col("failures") + prior_mean * prior_weight) / posterior_weight
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_weight + 1)
    )
    is_rejected = posterior_mean - margin > max(max_failure_rate, prior_mean)
    return host_counts_df.withColumns(
        {"host_failure_rate": posterior_mean, "host_rejected": is_rejected}
    )


def extract_domain(url: Column) -> Column:
    """Return a URL's lowercase hostname without ``www.``. Non-URL input is treated as a hostname."""
    hostname = F.coalesce(F.try_parse_url(url, F.lit("HOST")), url)
    return F.regexp_replace(F.lower(hostname), r"^www\.", "")


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and weight (in documents).

    Uses the method of moments: a rate observed on n documents has variance
    ``mean * (1 - mean) * (1/n + (1 - 1/n) / (weight + 1))``. Hosts are weighted equally so that a
    very large host cannot dominate the prior.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_counts_df.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, _MOST_PRIOR_WEIGHT
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / overdispersion - 1 if overdispersion > 0 else _MOST_PRIOR_WEIGHT
    return mean, min(max(weight, _LEAST_PRIOR_WEIGHT), _MOST_PRIOR_WEIGHT)


def _apply_quality_rules(
    docs_df: DataFrame, row: Column, host: Column | str, rules: QualityRules
) -> DataFrame:
    """Return each document's ``row``, ``host``, metrics, failed rules and a ``key`` for salting."""
    texts_df = ensure_parallelism(docs_df).select(
        row.alias("row"),
        as_column(host).cast("string").alias("host"),
        text_or_empty().alias("text"),
    )
    metrics_df = _compute_metrics(texts_df).withColumn(
        "key", F.monotonically_increasing_id()
    )
    return _with_failed_rules(metrics_df, rules)


def _compute_metrics(texts_df: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized_df = texts_df.withColumn("lines", lines).withColumn(
        "words", split_words(F.col("text"))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return tokenized_df.withColumn("windows", _sorted_windows(F.col("words"))).select(
        "row",
        "host",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def _sorted_windows(words: Column) -> Column:
    num_ngrams = F.greatest(F.size(words) - _REPEAT_WIDTH + 1, F.lit(0))
    shifted_words = (
        F.slice(words, offset + 1, num_ngrams).alias(f"word{offset}")
        for offset in range(_REPEAT_WIDTH)
    )
    return F.sort_array(
        F.arrays_zip(*shifted_words, indices(num_ngrams).alias("start"))
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. ``ngrams`` must be sorted."""

    def equals_next(index: Column) -> Column:
        is_equal = F.lit(True)
        for offset in reversed(range(_REPEAT_WIDTH)):
            is_equal &= (
                ngrams[index][f"word{offset}"] == ngrams[index + 1][f"word{offset}"]
            )
        return is_equal

    def get_word_positions(index: Column) -> Column:
        starts = (ngrams[index]["start"], ngrams[index + 1]["start"])
        return F.array(
            *(start + offset for start in starts for offset in range(_REPEAT_WIDTH))
        )

    duplicate_indices = F.filter(indices(F.size(ngrams) - 1), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def _with_failed_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    n_lines = F.col("n_lines")
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": 100 * F.col("n_symbols") > rules.max_symbol_percent * n_words,
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_line_percent * n_lines,
        "word_length": ~F.col("word_chars").between(
            rules.min_mean_word_length * n_words, rules.max_mean_word_length * n_words
        ),
    }
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    return metrics_df.withColumns(
        {
            "base_failed": failure_conditions["too_short"]
            | failure_conditions["repetitive"],
            "failed_rules": F.array_compact(failed_rules),
        }
    )
