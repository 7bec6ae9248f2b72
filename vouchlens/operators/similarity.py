"""Similarity self-joins for strings at edit distance 1 or 2, without a cross join.

Two strings are at edit distance 1 when deleting a character from one gives the other, or when
deleting the same position from both gives the same string. Both cases are equi-joins on hashes
that match only pairs belonging in the result, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import with_group_totals
from vouchlens.operators.sizing import shuffle_partitions
from vouchlens.operators.small_groups import with_small_group_totals
from vouchlens.workspace import pin

# Strings that share a hash are joined in slices of this size, since their pair count is quadratic.
_SLICE_TEXTS = 256
# Length of the blocking prefix for edit distance 2. It affects performance but not results.
_PREFIX_LENGTH = 20
# Up to this group size, pairwise comparison is cheaper than generating deletion variants.
_SMALL_GROUP_SIZE = 64


def one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Find pairs in each group whose strings differ by one insertion, deletion or substitution.

    Strings must be non-empty and unique within each group. The result has two structs, ``a`` and
    ``b``, each with all columns of ``df``; ``a`` holds the string that sorts first. The cost is
    linear in string length.
    """
    texts = pin(
        df.select(
            F.monotonically_increasing_id().alias("id"),
            F.xxhash64(*keys).alias("group_hash"),
            F.struct(*df.columns).alias("row"),
        )
    ).withColumn("text", F.col("row")[text_col])
    deletions = pin(
        _deletion_hashes(texts.join(_find_unmatchable_ids(texts), "id", "left_anti"))
    )

    pairs = _matching_ids(deletions)
    # A string's matches are bounded by its possible edits, so these joins have no hot keys.
    for side in ("first", "second"):
        pairs = pairs.join(
            texts.selectExpr(f"id AS {side}", f"row AS {side}_row"), side
        )
    left = F.col("first_row")
    right = F.col("second_row")
    is_ordered = left[text_col] < right[text_col]
    # Compare the actual values to rule out hash collisions.
    same_group = all_of(left[key].eqNullSafe(right[key]) for key in keys)
    return pairs.filter(
        same_group & _differ_only_at_position(left[text_col], right[text_col])
    ).select(
        F.when(is_ordered, left).otherwise(right).alias("a"),
        F.when(is_ordered, right).otherwise(left).alias("b"),
    )


def two_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Like :func:`one_edit_pairs`, but for strings at edit distance 1 or 2.

    The prefixes of two such strings are equal after at most two deletions from each. Candidates
    that meet this condition are compared in full, block by block, which distributes a common
    prefix across many tasks. A small group forms a single block. The cost is quadratic in the
    number of strings in a group with similar prefixes. ``df`` is scanned more than once.
    """
    keyed = df.select(
        F.xxhash64(*keys).alias("group_hash"), F.struct(*df.columns).alias("row")
    )
    with_group_size = with_small_group_totals(keyed, ["group_hash"], texts=F.count("*"))
    prefix_length = F.when(
        F.col("texts") > _SMALL_GROUP_SIZE, _PREFIX_LENGTH
    ).otherwise(0)
    prefix = F.left(F.col("row")[text_col], prefix_length).alias("start")
    with_prefix = pin(
        with_group_size.filter("texts > 1").select("group_hash", prefix, "row"),
        compact=True,
    )
    with_prefix_count = with_group_totals(
        with_prefix, ["group_hash", "start"], spread_by=["row"], size=F.count("*")
    )
    salt = F.pmod(F.xxhash64("row"), F.ceil(F.col("size") / _SLICE_TEXTS))
    texts = pin(
        with_prefix_count.withColumn("id", F.xxhash64("group_hash", "start", salt)),
        compact=True,
    )

    pairs = _similar_prefix_pairs(texts.drop("row"))
    for side in ("first", "second"):
        block_rows = texts.selectExpr(f"id AS {side}", f"row AS {side}_row")
        pairs = pairs.repartition(shuffle_partitions(df), side).join(block_rows, side)
    left = F.col("first_row")
    right = F.col("second_row")
    is_ordered = left[text_col] < right[text_col]
    is_unique_pair = F.expr("first != second") | is_ordered
    same_group = all_of(left[key].eqNullSafe(right[key]) for key in keys)
    return pairs.filter(
        is_unique_pair
        & same_group
        & (F.levenshtein(left[text_col], right[text_col], 2) > 0)
    ).select(
        F.when(is_ordered, left).otherwise(right).alias("a"),
        F.when(is_ordered, right).otherwise(left).alias("b"),
    )


def _similar_prefix_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair block ids (``first``, ``second``) with equal prefixes after up to two deletions each."""
    blocks = prefixes.repartition(shuffle_partitions(prefixes), "id").distinct()
    # Deleting a position past the end of the string is a no-op.
    deletion_expr = "overlay(overlay(start, '', two, 1), '', one, 1)"
    variants = (
        blocks.withColumn("one", F.expr("explode(sequence(1, length(start) + 1))"))
        .withColumn(
            "two",
            F.expr("explode(sequence(one + 1, greatest(one, length(start)) + 1))"),
        )
        .selectExpr("id", f"xxhash64(group_hash, {deletion_expr}) AS remainder")
    )
    cross_block_pairs = _pairs_in_buckets(
        variants.repartition("remainder").distinct(), ["remainder"]
    )
    same_block_pairs = prefixes.filter("size > 1").selectExpr(
        "id AS first", "id AS second"
    )
    return union_by_name(
        [cross_block_pairs.select("first", "second"), same_block_pairs]
    ).distinct()


def _matching_ids(deletions: DataFrame) -> DataFrame:
    """Pair ids where ``second`` is ``first`` with a substitution or insertion at ``position``."""
    left, right = (
        deletions.withColumnRenamed("id", side) for side in ("first", "second")
    )
    substitutions = _pairs_in_buckets(deletions, ["shortened", "position"])
    full_hashes = left.filter("position = 0").selectExpr("first", "whole AS shortened")
    insertions = full_hashes.join(right, "shortened")
    edits = union_by_name(
        pairs.select("first", "second", "position")
        for pairs in (substitutions, insertions)
    )
    return edits.dropDuplicates(["first", "second"])


def _pairs_in_buckets(df: DataFrame, bucket_cols: list[str]) -> DataFrame:
    """Return all id pairs (``first``, ``second``) in each bucket, salting large buckets."""
    # A bucket has at most one string per character, so the alphabet size bounds this window.
    bucket_size = F.count("*").over(Window.partitionBy(*bucket_cols))
    candidates = df.withColumn("size", bucket_size).filter("size > 1")
    num_slices = F.ceil(F.col("size") / _SLICE_TEXTS)
    left, right = (
        candidates.select(
            *bucket_cols, F.col("id").alias(side), salt.alias("slice")
        ).repartition(shuffle_partitions(df), *bucket_cols, "slice")
        for side, salt in (
            ("first", F.pmod(F.xxhash64("id"), num_slices)),
            ("second", F.explode(F.sequence(F.lit(0), num_slices - 1))),
        )
    )
    return left.join(right, [*bucket_cols, "slice"]).filter("first < second")


def _differ_only_at_position(left: Column, right: Column) -> Column:
    def delete_char(text: Column) -> Column:
        return F.overlay(text, F.lit(""), F.col("position") + 1, 1)

    is_substitution = F.length(left) == F.length(right)
    return delete_char(right) == F.when(is_substitution, delete_char(left)).otherwise(
        left
    )


def _find_unmatchable_ids(texts: DataFrame) -> DataFrame:
    """Return the ids of strings that cannot have a match, which is usually most of them.

    A single edit leaves either the first or the last half of the shorter string intact. Each string
    emits hashes of both halves, computed for its own length and for its length minus one. If no
    other string shares any of these hashes, it has no match.
    """
    half_hash_exprs = [
        f"xxhash64(group_hash, {length_expr}, '{side}', {side}(text, ({length_expr} + {round_up}) DIV 2))"
        for length_expr in ("length(text)", "length(text) - 1")
        for side, round_up in (("left", 0), ("right", 1))
    ]
    return (
        texts.selectExpr("id", f"explode(array({', '.join(half_hash_exprs)})) AS half")
        .groupBy("half")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .count()
        .filter(F.col("count") == len(half_hash_exprs))
        .select("id")
    )


def _deletion_hashes(texts: DataFrame) -> DataFrame:
    """Hash each string (``whole``) and its deletion variant at each position (``shortened``).

    A string's hash is the XOR of its (character, position) hashes, so two running XORs give the
    hash of every deletion variant without materializing the variant.
    """
    chars = texts.repartition("id").selectExpr(
        "id", "group_hash", "posexplode(split(text, '')) AS (position, letter)"
    )
    char_hashes = chars.selectExpr(
        "id",
        "position",
        "xxhash64(group_hash, letter, position) AS in_place",
        "xxhash64(group_hash, letter, position - 1) AS moved_up",
    )
    window = Window.partitionBy("id").orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = (
        F.bit_xor("in_place").over(running_window).bitwiseXOR(F.col("in_place"))
    )
    suffix_hash = (
        F.bit_xor("moved_up")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("moved_up").over(running_window))
    )
    return char_hashes.select(
        "id",
        "position",
        F.bit_xor("in_place").over(full_window).alias("whole"),
        prefix_hash.bitwiseXOR(suffix_hash).alias("shortened"),
    )
