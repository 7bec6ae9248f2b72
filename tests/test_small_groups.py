"""Test the results and shuffle volume of operations on mostly small groups."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support import counting_shuffle, make_df, make_tables, collect_sorted_rows
from vouchlens.operators.similarity import two_edit_pairs
from vouchlens.operators.small_groups import with_small_group_totals
from vouchlens.plans.learning import referee_identity_resolution


def test_totals_are_added_for_small_groups_and_hot_keys_but_not_null_keys(strained):
    keys = [*range(300), *range(100), *[7] * 900, *[None] * 500]
    df = make_df(strained, [(key,) for key in keys], key="bigint")
    totals_df = with_small_group_totals(df, ["key"], size=F.count("*"))
    group_sizes = Counter(key for key in keys if key is not None)
    assert Counter(collect_sorted_rows(totals_df)) == Counter(
        (key, group_sizes.get(key)) for key in keys
    )


def test_two_edit_pairs_skip_deletion_variants_for_small_groups(strained):
    # The names are synthetic.
    names = ("mira tovelan", "mora tovelam", "oren daskelund")
    texts = [(group, name) for group in range(200) for name in names]
    df = make_df(strained, texts, group="bigint", text="string")
    with counting_shuffle(strained) as shuffle_metrics:
        pairs_df = two_edit_pairs(df, ["group"], "text")
        actual = collect_sorted_rows(
            pairs_df.selectExpr("a.group", "a.text AS one", "b.text AS other")
        )
    assert actual == [(group, *names[:2]) for group in range(200)]
    assert 0 < shuffle_metrics["rows"] < 20 * len(texts)


def test_identity_resolution_limits_phone_shuffle_volume(spark):
    # Names and phones are synthetic. Phones are long and random so they dominate shuffle size.
    rng = random.Random(0)
    phones = [rng.randbytes(2000).hex() for _ in range(300)]
    referrals = [
        {
            "referral_id": f"r{i}",
            "referee_name": f"guest {i % 300}",
            "referee_phone": phone,
        }
        for i, phone in enumerate([*phones, phones[0]])
    ]
    tables = make_tables(spark, user_referrals=referrals)
    with counting_shuffle(spark) as shuffle_metrics:
        identities_df = referee_identity_resolution(spark, tables)
    assert collect_sorted_rows(
        identities_df.filter("person_records > 1").select("record_id")
    ) == [("r0",), ("r300",)]
    assert 0 < shuffle_metrics["bytes"] < 5 * sum(map(len, phones))
