"""Skew-resistant many-to-one joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.sizing import fits_broadcast
from vouchlens.operators.skew import SALT, HotKeys, find_hot_keys_per_key
from vouchlens.schemas import quoted
from vouchlens.workspace import pin

_LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
# Salting is cheap and several large keys can hash to the same task, so the threshold is a quarter
# of an average partition.
_SALTED_FRACTION = 0.25
# Bloom filter size in bits (8 MiB), regardless of the number of keys.
_SIEVE_BITS = 1 << 26


def find_hot_keys_for_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> HotKeys:
    """Find the join keys that need salting. Detection is skipped for a broadcast join."""
    return find_hot_keys_for_joins(facts, {tuple(on): [lookup]})[tuple(on)]


def find_hot_keys_for_joins(
    facts: DataFrame, lookups: Mapping[tuple[str, ...], Sequence[DataFrame]]
) -> dict[tuple[str, ...], HotKeys]:
    """Like :func:`find_hot_keys_for_join` for several join keys, in one pass over ``facts``."""
    shuffle_keys = [
        key for key, dfs in lookups.items() if not all(map(fits_broadcast, dfs))
    ]
    hot_keys = dict(
        zip(shuffle_keys, find_hot_keys_per_key(facts, shuffle_keys, _SALTED_FRACTION))
    )
    return {key: hot_keys.get(key, HotKeys(key)) for key in lookups}


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has one or a few rows per key.

    A lookup within Spark's broadcast threshold is broadcast, so skew has no effect. Otherwise both
    sides are shuffled: fact rows with a hot key are salted by their ``spread_by`` columns, and
    only those keys' lookup rows are replicated across the salts. Pass ``hot`` when the hot keys
    can be detected on a cheaper DataFrame than ``facts``. Null keys never match.
    """
    if hot is None:
        hot = find_hot_keys_for_join(facts, lookup, on)
    return lookup_joins(facts, [lookup], on, spread_by=spread_by, how=how, hot=hot)


def lookup_joins(
    facts: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    hot: HotKeys,
) -> DataFrame:
    """Like :func:`lookup_join` for several lookups that share a join key and a single shuffle."""
    join_keys = list(on)
    if hot:
        facts = hot.spread(facts, spread_by)
        join_keys = [*on, SALT]
        lookups = [hot.replicate(lookup) for lookup in lookups]
    for lookup in lookups:
        _validate_join_inputs(facts, lookup, join_keys, how)
        facts = facts.join(lookup, join_keys, how)
    return facts.drop(SALT) if hot else facts


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    *,
    spread_by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Add group aggregates to each row without sending a whole group to one task as a window would.

    Rows with a null key get null aggregates. ``rows`` is read more than once.
    """
    totals = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    return lookup_join(rows, totals, keys, spread_by=spread_by)


def prune_to_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows with no match in ``keys``, if ``keys`` is small enough to broadcast.

    This is only an optimization for a subsequent join: it avoids shuffling a large table when a
    small batch is looked up in it. For a large batch it is a no-op.
    """
    return rows.join(keys, keys.columns, "left_semi") if fits_broadcast(keys) else rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    Each key sets one bit in a fixed-size Bloom filter, which is broadcast. The first DataFrame has
    every matching row, plus false positives at a rate of about 1.5 percent per million keys.
    """
    bit = f"pmod(xxhash64({', '.join(map(quoted, keys.columns))}), {_SIEVE_BITS})"
    word = F.expr(f"{bit} DIV 64")
    mask = f"shiftleft(1L, int({bit} % 64))"
    bloom_filter = pin(
        keys.groupBy(word.alias("_word")).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    joined = rows.withColumn("_word", word).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr(f"(coalesce(_bits, 0L) & {mask}) != 0")
    candidates, unmatched = (
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def _validate_join_inputs(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> None:
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}.")
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    mismatched = [name for name in on if fact_types.get(name) != lookup_types.get(name)]
    if mismatched:
        raise ValueError(f"Both sides need these keys, with equal types: {mismatched}")
    duplicate_cols = sorted(fact_types.keys() & lookup_types.keys() - set(on))
    if duplicate_cols and how in ("left", "inner"):
        raise ValueError(f"The join would repeat these column names: {duplicate_cols}")
