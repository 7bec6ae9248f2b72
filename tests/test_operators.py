"""Test table operators against Python reference implementations on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from vouchlens.operators.frames import conform_to_schema, prefix_columns
from vouchlens.operators.joins import lookup_join, with_group_totals
from vouchlens.operators.latest import latest_per_key
from vouchlens.operators.ordered import (
    RunningChecksum,
    NextValue,
    PreviousValue,
    RunningSum,
    collapse_runs,
    number_rows,
    with_running_measures,
)
from vouchlens.operators.profiling import profile_tables
from vouchlens.operators.quantiles import exact_median
from vouchlens.operators.ranking import fill_quota, top_k_per_group
from vouchlens.operators.sessions import merge_sessions, build_session_fragments
from vouchlens.operators.similarity import one_edit_pairs, two_edit_pairs
from vouchlens.operators.skew import find_hot_keys

_RNG = random.Random(1)
# (key, id, value): "hot" and null each account for over a third of the rows; values are sparse.
SKEWED_ROWS = [
    (
        _RNG.choices(["hot", None, f"k{_RNG.randrange(40)}"], [45, 35, 20])[0],
        row_id,
        _RNG.randrange(3) if row_id % 1000 < 250 else None,
    )
    for row_id in range(2000)
]


@pytest.fixture(scope="module")
def skewed(strained):
    shuffled_rows = random.Random(2).sample(SKEWED_ROWS, len(SKEWED_ROWS))
    return make_df(strained, shuffled_rows, key="string", id="bigint", value="bigint")


def group_rows_by_key():
    groups = defaultdict(list)
    for key, row_id, value in SKEWED_ROWS:
        groups[key].append((row_id, value))
    return groups


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_flags_only_overrepresented_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_rows = [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)]
    lookup_df = make_df(strained, lookup_rows, key="string", found="int")
    salted_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(strained, skewed):
    hot_key_df = skewed.filter("key = 'hot'")
    lookup_df = make_df(strained, [("hot", 1)], key="string", n="int")
    assert largest_partition_share(hot_key_df.join(lookup_df, "key", "left")) == 1
    assert (
        largest_partition_share(
            lookup_join(hot_key_df, lookup_df, ["key"], spread_by=["id"])
        )
        < 0.5
    )


def test_small_lookup_is_broadcast_without_salt(spark):
    fact_df = make_df(spark, SKEWED_ROWS, key="string", id="bigint", value="bigint")
    lookup_df = make_df(spark, [("hot", 1)], key="string", found="int")
    plan = get_physical_plan(lookup_join(fact_df, lookup_df, ["key"], spread_by=["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_duplicate_columns_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="repeat"):
        lookup_join(skewed, skewed, ["key"], spread_by=["id"])
    with pytest.raises(ValueError, match="equal types"):
        lookup_join(
            skewed, skewed.selectExpr("int(id) AS id"), ["id"], spread_by=["id"]
        )


def test_group_totals_are_added_to_every_row(skewed):
    non_null_key_df = skewed.dropna(subset="key")
    totals_df = with_group_totals(
        non_null_key_df, ["key"], spread_by=["id"], n=F.count("*")
    )
    expected = {(key, len(rows)) for key, rows in group_rows_by_key().items() if key}
    assert set(collect_sorted_rows(totals_df.select("key", "n"))) == expected


def test_running_measures_carry_across_slices(skewed):
    measures = {
        "total": RunningSum("id"),
        "before": PreviousValue("value"),
        "after": NextValue("value"),
    }
    expected = []
    for rows in group_rows_by_key().values():
        for index, (row_id, _) in enumerate(rows):
            preceding = (
                value for _, value in reversed(rows[:index]) if value is not None
            )
            following = (value for _, value in rows[index + 1 :] if value is not None)
            total = sum(other_id for other_id, _ in rows[: index + 1])
            expected.append(
                (row_id, total, next(preceding, None), next(following, None))
            )
    result_df = with_running_measures(skewed, ["key"], ["id"], measures)
    assert collect_sorted_rows(result_df.select("id", *measures)) == sorted(expected)


def test_global_running_measures_avoid_single_partition(skewed):
    result_df = with_running_measures(
        skewed,
        [],
        ["id"],
        {"total": RunningSum("id"), "checksum": RunningChecksum("id")},
    )
    ids = range(len(SKEWED_ROWS))
    expected = zip(ids, accumulate(ids), accumulate(ids, xor))
    assert collect_sorted_rows(result_df.drop("key", "value")) == list(expected)
    assert (
        "SinglePartition" not in get_physical_plan(result_df)
        and largest_partition_share(result_df) < 0.4
    )


def test_row_numbering_distributes_hot_key_across_partitions(skewed):
    numbered_df = number_rows(
        skewed.filter("key = 'hot'"), [F.desc("id")], "number", ["key"]
    )
    ids = [row_id for row_id, _ in reversed(group_rows_by_key()["hot"])]
    assert collect_sorted_rows(numbered_df.select("number", "id")) == list(
        enumerate(ids, start=1)
    )
    assert largest_partition_share(numbered_df) < 0.6


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered_df = number_rows(skewed, [F.asc_nulls_last("value"), "id"], "number")
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[2] is None, row[2], row[1]))
    assert collect_sorted_rows(numbered_df.select("number", "id")) == [
        (row_number, row[1]) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_collapse_runs_merges_runs_across_slices(skewed):
    expected = set()
    for key, rows in group_rows_by_key().items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for version, (run, next_start) in enumerate(zip(runs, next_starts), start=1):
            expected.add(
                (key, version, run[0][1], run[0][0], run[-1][0], len(run), next_start)
            )
    assert (
        set(collect_sorted_rows(collapse_runs(skewed, ["key"], "id", ["value"])))
        == expected
    )


@pytest.mark.parametrize("column", ["id", "value"])
def test_exact_median(skewed, column):
    groups = {
        key: [
            row[column == "value"] for row in rows if row[column == "value"] is not None
        ]
        for key, rows in group_rows_by_key().items()
    }
    expected = {
        key: statistics.median(values) for key, values in groups.items() if values
    }
    assert (
        dict(collect_sorted_rows(exact_median(skewed, ["key"], column, "median")))
        == expected
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(skewed, k):
    top_k_df = top_k_per_group(skewed, ["key"], ["id"], k, "place")
    expected = [
        (row_id, rank)
        for rows in group_rows_by_key().values()
        for rank, (row_id, _) in enumerate(rows[:k], start=1)
    ]
    assert collect_sorted_rows(top_k_df.select("id", "place")) == sorted(expected)
    assert ("Partial" if k == 3 else "_slice") in get_physical_plan(top_k_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("quota, taken", [(0, 2), (1, 2), (4, 4), (7, 7), (20, 9)])
def test_fill_quota_always_includes_guaranteed_rows(spark, keys, quota, taken):
    df = make_df(
        spark, [("a", row_id) for row_id in range(9)], key="string", id="bigint"
    )
    selected_df = fill_quota(df, F.col("id") >= 7, ["id"], quota, keys)
    assert collect_sorted_rows(selected_df.select("id")) == [
        (row_id,) for row_id in [*range(taken - 2), 7, 8]
    ]


def test_latest_per_key_ranks_nulls_last_and_preserves_null_fields(spark):
    rows = [("a", None, "x"), ("a", -5, None), ("b", None, "y")]
    versions_df = make_df(spark, rows, key="string", rank="bigint", text="string")
    expected = [("a", -5, None, 2), ("b", None, "y", 1)]
    for order_by in (["rank"], ["rank", "text"]):
        assert (
            collect_sorted_rows(
                latest_per_key(versions_df, ["key"], order_by, n=F.count("*"))
            )
            == expected
        )


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(strained):
    rng = random.Random(3)
    texts = {
        (rng.choice("gggh"), "".join(rng.choices("ab😀é ", k=rng.randint(1, 7))))
        for _ in range(700)
    }
    long_text = "".join(rng.choices("abc", k=5000))
    texts |= {
        ("long", long_text),
        ("long", long_text + "x"),
        ("long", "x" + long_text[1:]),
    }
    expected = [
        (left_group, left, right)
        for (left_group, left), (right_group, right) in combinations(sorted(texts), 2)
        if left_group == right_group and is_one_edit_apart(left, right)
    ]
    pairs_df = one_edit_pairs(
        make_df(strained, texts, group="string", text="string"), ["group"], "text"
    )
    assert (
        collect_sorted_rows(
            pairs_df.selectExpr("a.group", "a.text AS one", "b.text AS other")
        )
        == expected
    )


def test_bucket_spanning_multiple_slices_emits_each_pair_once(strained):
    texts = [f"a{chr(0x4E00 + offset)}" for offset in range(600)]
    df = make_df(
        strained, [("g", text) for text in texts], group="string", text="string"
    )
    pairs_df = one_edit_pairs(df, ["group"], "text").selectExpr(
        "a.text AS one", "b.text AS other"
    )
    assert collect_sorted_rows(pairs_df) == list(combinations(texts, 2))


def test_one_edit_pairs_compare_long_strings_without_truncation(spark):
    prefix = "".join(random.Random(4).choices("abcé", k=200_000))
    texts = [("g", prefix + suffix) for suffix in ("xy", "xz", "pq")]
    pairs_df = one_edit_pairs(
        make_df(spark, texts, group="string", text="string"), ["group"], "text"
    )
    assert collect_sorted_rows(
        pairs_df.selectExpr("right(a.text, 2)", "right(b.text, 2)")
    ) == [("xy", "xz")]


def test_two_edit_pairs_match_brute_force(strained):
    rng = random.Random(5)

    def random_text(min_length, max_length):
        return "".join(rng.choices("ab😀é ", k=rng.randint(min_length, max_length)))

    def apply_random_edit(text):
        index = rng.randrange(len(text) + 1)
        return text[:index] + random_text(0, 1) + text[index + rng.randint(0, 1) :]

    texts = {(rng.choice("gh"), random_text(1, 6)) for _ in range(200)}
    for original in [
        random_text(length, length) for length in (18, 19, 20, 21, 22, 60)
    ]:
        texts |= {
            ("edited", apply_random_edit(apply_random_edit(original)))
            for _ in range(60)
        } | {("edited", original)}
    texts |= {("one start", "x" * 30 + random_text(4, 6)) for _ in range(700)}
    df = make_df(strained, texts, group="string", text="string")
    all_pairs_df = df.toDF("group", "one").join(df.toDF("group", "other"), "group")
    pairs_df = two_edit_pairs(df, ["group"], "text")
    assert collect_sorted_rows(
        pairs_df.selectExpr("a.group", "a.text AS one", "b.text AS other")
    ) == collect_sorted_rows(
        all_pairs_df.filter("one < other AND levenshtein(one, other) <= 2")
    )


def test_session_gap_boundary_is_inclusive(strained):
    start = datetime(1969, 12, 31, 23, 45)
    gap = timedelta(minutes=30)
    epsilon = timedelta.resolution
    timestamps = [start, start, start + gap, start + 2 * gap + epsilon]
    events_df = make_df(
        strained, [("a", ts) for ts in timestamps], key="string", at="timestamp_ntz"
    )
    fragments_df = build_session_fragments(
        events_df, ["key"], "at", gap, events=F.count("*")
    )
    assert collect_sorted_rows(
        merge_sessions(fragments_df, ["key"], gap, ["events"])
    ) == [
        ("a", timestamps[0], timestamps[2], 3),
        ("a", timestamps[3], timestamps[3], 1),
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_profile_handles_edge_case_columns_and_empty_table(spark, exact):
    rows = [("", None, 0.0), ("a", None, -0.0), ("A", None, None), ("a", None, 1.0)]
    df = make_df(
        spark, rows, **{"odd.name": "string", "unused": "date", "amount": "double"}
    )
    profile_df = profile_tables({"full": df, "none": df.limit(0)}, exact).drop("slot")
    assert collect_sorted_rows(profile_df) == [
        ("full", "amount", "double", 4, 1, 2),
        ("full", "odd.name", "string", 4, 0, 3),
        ("full", "unused", "date", 4, 4, 0),
        ("none", None, None, 0, 0, 0),
    ]


def test_conform_to_schema_and_prefix_columns(spark):
    df = make_df(spark, [(1, "x")], old="int", extra="string")
    conformed_df = conform_to_schema(
        df, {"absent": "date", "new": "string"}, {"new": ["older", "old"]}
    )
    assert conformed_df.dtypes == [("absent", "date"), ("new", "string")]
    assert collect_sorted_rows(conformed_df) == [(None, "1")]
    assert prefix_columns(df, "my_", {"old": "id"}).columns == ["id", "my_extra"]
    with pytest.raises(ValueError, match="my_extra"):
        prefix_columns(df, "my_", {"old": "my_extra"})
