"""Detect and redact credentials in text. No Python code runs on the executors.

Three regexes match common credential formats. Other keys are detected by their randomness: every
long token, and every long part of one, is scored by :mod:`vouchlens.llm.randomness`. Short tokens
are more likely to pass by chance, so the p-value cutoff is calibrated on the whole corpus for each
encoding and length bucket to control the false discovery rate.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import text_or_empty
from vouchlens.llm.expressions import indices, let, merge_spans, prefix_sums
from vouchlens.llm.randomness import score_randomness
from vouchlens.operators.sizing import ensure_parallelism

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = rf"""(?i)({_SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_RUN = "[0-9a-f]{16,}"
_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"
_SEPARATOR = "[+/_-]"
# A prefix or suffix around a key in an identifier or path: a word with an optional short number.
_WORD = "(?:[A-Z]?[a-z]{1,15}|[A-Z]{0,15})[0-9]{0,4}"
_REVERSED_WORD = "[0-9]{0,4}(?:[a-z]{1,15}[A-Z]?|[A-Z]{0,15})"
# Numbers, capitalized words and single-case words joined by punctuation are not encoded data.
_PLAIN = "^(?![a-z]+=*$|[A-Z]+=*$)(?:[^A-Za-z]*|[^a-z0-9]*|[^0-9][^A-Z0-9]*)$"

# Candidate p-value cutoffs. The lowest is the fraction of real keys that is always missed.
_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.35, 0.5)
# The top fraction of the p-value range above a cutoff, assumed to contain only random tokens.
_TRUSTED_FRACTION = 0.7
# Pseudocounts and standard errors added to that range, so real keys are not rejected by chance.
_ASSUMED_TOKENS, _ASSUMED_ERRORS = 3, 0.5
_CHUNK_CHARS = 1024


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    ``assign`` spans an entire assignment of 12 or more characters to a name such as ``password``,
    ``access`` is a cloud access key id, and ``hex`` is a run of 16 or more lowercase hex digits;
    these may overlap. ``random`` is a token of at least ``min_length`` characters that passes the
    randomness tests or, failing that, a part of it that does (e.g. after a prefix or in a path),
    unless another kind already covers it. Findings are sorted by start, then by kind in the order
    above. Texts are scanned in full regardless of length; null or empty texts have no findings.
    """
    if min_length < 5:
        raise ValueError("The tests of randomness need five characters or more.")
    docs = ensure_parallelism(docs)
    cutoffs = calibrate_cutoffs(docs, false_discovery_rate, min_length)
    text = text_or_empty()

    def extract_assignment_parts(assignment: Column) -> Column:
        value_length = F.length(F.regexp_extract(assignment, _ASSIGNMENT, 2))
        return F.filter(
            _full_match_parts(assignment),
            lambda _: value_length >= _MIN_ASSIGNED_LENGTH,
        )

    def extract_random_parts(token: Column) -> Column:
        random_parts = F.filter(
            _candidates(token, min_length),
            lambda part: _passes_cutoff(part.text, cutoffs),
        )
        return let(random_parts, _drop_nested_parts)

    spans = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT, extract_assignment_parts),
        _find_match_spans(text, "access", _ACCESS_KEY, _full_match_parts),
        _find_match_spans(text, "hex", _HEX_RUN, _full_match_parts),
        _find_match_spans(
            text, "random", _token_pattern(min_length), extract_random_parts
        ),
    )
    return docs.withColumn("secrets", let(F.sort_array(spans), _drop_covered_tokens))


def redact_secrets(
    scanned_docs: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Merge the spans in ``secrets`` and replace each merged span in ``text`` with a placeholder.

    Runs in time linear in the text length, regardless of the number of secrets.
    """

    def redact_spans(spans: Column, chunks: Column) -> Column:
        # Spark scans from the start of a string to find an offset, so pass only the relevant chunks.
        def extract_gap(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, i)["start"], F.size(chunks) * _CHUNK_CHARS)
            first, last = ((bound / _CHUNK_CHARS).cast("int") for bound in (start, end))
            chunk_text = F.concat_ws("", F.slice(chunks, first + 1, last - first + 1))
            return F.substr(chunk_text, start % _CHUNK_CHARS + 1, end - start)

        return F.array_join(
            F.transform(indices(F.size(spans) + 1), extract_gap), placeholder
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    inputs = F.struct(
        merge_spans(F.col("secrets")).alias("spans"), chunks.alias("chunks")
    )
    redacted = F.when(
        F.size("secrets") > 0, let(inputs, lambda x: redact_spans(x.spans, x.chunks))
    )
    return scanned_docs.withColumn("text", redacted.otherwise(F.col("text")))


def calibrate_cutoffs(
    docs: DataFrame, false_discovery_rate: float, min_length: int = 20
) -> dict[str, float]:
    """Return the lowest cutoff that meets ``false_discovery_rate`` per encoding and length bucket.

    P-values are uniform for random tokens and small for others, so the highest p-values give an
    estimate of the number of random tokens (Storey, 2002). Any excess over that estimate above a
    cutoff counts as false positives, capped at the number of tokens below the cutoff. Strata with
    no acceptable cutoff are omitted. Tokens are deduplicated before counting, and the result has
    at most about a hundred entries.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(_token_pattern(min_length)), 0
    )
    tokens = (
        docs.select(F.explode(matches).alias("token"))
        .select(
            F.explode(_candidates(F.col("token"), min_length)["text"]).alias("token")
        )
        .distinct()
    )
    scored_tokens = tokens.select(
        "token", F.inline(F.array(score_randomness(F.col("token"))))
    )
    cutoff_stats = (
        scored_tokens.filter("encoding IS NOT NULL")
        .withColumn("cutoff", F.explode(F.lit(list(_CUTOFFS))))
        .groupBy(_stratum(F.col("token"), F.col("encoding")).alias("stratum"), "cutoff")
        .agg(
            F.expr("count(*) AS tokens"),
            F.expr("count_if(p_value >= cutoff) AS alarms"),
            F.expr(
                f"count_if(1 - p_value <= {_TRUSTED_FRACTION} * (1 - cutoff)) AS trusted"
            ),
        )
    )
    positives = F.col("alarms")
    total = F.col("tokens")
    std_error = F.sqrt(positives * _TRUSTED_FRACTION * (1 - _TRUSTED_FRACTION))
    margin = _ASSUMED_TOKENS * positives / total + _ASSUMED_ERRORS * std_error
    true_positives = (F.col("trusted") + margin) / _TRUSTED_FRACTION
    false_positives = F.least(positives - true_positives, total - positives)
    valid_cutoffs = cutoff_stats.filter(
        false_positives <= false_discovery_rate * positives
    )
    return dict(valid_cutoffs.groupBy("stratum").agg(F.min("cutoff")).collect())


def _token_pattern(min_length: int) -> str:
    return f"(?<!{_TOKEN_SYMBOL}){_TOKEN_SYMBOL}{{{min_length},}}+={{0,2}}"


def _part(start: Column, text: Column) -> Column:
    return F.struct(start.alias("start"), text.alias("text"))


def _full_match_parts(match: Column) -> Column:
    return F.array(_part(F.lit(0), match))


def _candidates(token: Column, min_length: int) -> Column:
    """Return candidate keys: the token, the token without surrounding words, and each segment."""
    prefix_pattern, suffix_pattern = (
        f"^(?:{word}{_SEPARATOR}(?=.{{{min_length}}}))*+(.*)"
        for word in (_WORD, _REVERSED_WORD)
    )

    def strip_suffix(remainder: Column) -> Column:
        text = F.reverse(F.regexp_extract(F.reverse(remainder), suffix_pattern, 1))
        return F.array(_part(F.length(token) - F.length(remainder), text))

    def add_offsets(segments: Column) -> Column:
        ends = prefix_sums(F.transform(segments, lambda segment: F.length(segment) + 1))
        return F.zip_with(
            segments,
            ends,
            lambda segment, end: _part(end - F.length(segment) - 1, segment),
        )

    all_parts = F.concat(
        _full_match_parts(token),
        let(F.regexp_extract(token, prefix_pattern, 1), strip_suffix),
        let(F.split(token, _SEPARATOR), add_offsets),
    )
    parts = F.when(token.rlike(_SEPARATOR), all_parts).otherwise(
        _full_match_parts(token)
    )
    return F.filter(
        parts,
        lambda part: (F.length(part.text) >= min_length) & ~part.text.rlike(_PLAIN),
    )


def _drop_nested_parts(parts: Column) -> Column:
    """Drop parts nested inside the first one, which is the widest whenever parts overlap."""
    first = F.get(parts, 0)
    end = first["start"] + F.length(first["text"])
    return F.filter(
        parts, lambda part, i: (i == 0) | ~part.start.between(first["start"], end - 1)
    )


def _stratum(token: Column, encoding: Column) -> Column:
    """Build a key from the encoding and length bucket (two per doubling, capped at length 256)."""
    return F.concat_ws(
        ":", encoding, F.floor(2 * F.log2(F.least(F.length(token), F.lit(256))))
    )


def _passes_cutoff(token: Column, cutoffs: Mapping[str, float]) -> Column:
    if not cutoffs:
        return F.lit(False)
    cutoff_map = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))

    def passes(result: Column) -> Column:
        return result.p_value >= F.try_element_at(
            cutoff_map, _stratum(token, result.encoding)
        )

    return let(score_randomness(token), passes)


def _find_match_spans(
    text: Column, kind: str, pattern: str, extract_parts: Callable[[Column], Column]
) -> Column:
    """Return spans for the parts of an ASCII pattern's matches, using prefix sums for offsets."""

    def match_to_spans(match: Column, match_end: Column) -> Column:
        def part_to_span(part: Column) -> Column:
            start = match_end - F.octet_length(match) + part.start
            order = F.lit(KINDS.index(kind))
            end = start + F.length(part.text)
            return F.struct(
                start.alias("start"), order.alias("order"), end.alias("end")
            )

        return F.transform(extract_parts(match), part_to_span)

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.flatten(F.zip_with(matches, prefix_sums(lengths), match_to_spans))

    def locate_matches(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_covered_tokens(spans: Column) -> Column:
    def should_keep(span: Column, i: Column) -> Column:
        is_covered = F.coalesce(F.get(spans, i - 1)["end"] >= span["end"], F.lit(False))
        return (span["order"] < len(PATTERN_KINDS)) | ~is_covered

    def to_finding(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["order"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.filter(spans, should_keep), to_finding)
