"""Test the accuracy of the ML jobs on held-out data and synthetic cases."""

from datetime import datetime, timedelta
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_result,
    make_tables,
    read_rows,
    run_sql,
    sample_folder,
)
from vouchlens.plans import learning
from vouchlens.sources.tables import open_tables
from vouchlens.specs import expand_macros

SPLIT_SQL = """
    SELECT referral_id, label,
           CASE WHEN label IS NULL THEN 'unlabelled' WHEN referral_at < '2026-01-01' THEN 'train'
                ELSE 'test' END AS split
    FROM ({labelled})"""
IS_HELD_OUT = "referral_at IS NULL OR year(referral_at) >= 2026"


def roc_auc(labels, scores):
    positives = scores[labels.astype(bool)]
    negatives = scores[~labels.astype(bool)]
    return (
        np.mean(np.sign(positives.to_numpy()[:, None] - negatives.to_numpy())) / 2 + 0.5
    )


def collect_sorted_scores(scores_df):
    return scores_df.toPandas().sort_values("referral_id", ignore_index=True)


def test_fraud_risk_ranks_held_out_fraud_without_label_leakage(spark, sample, tmp_path):
    scores_df = learning.fraud_risk_model(spark, sample, str(tmp_path))
    labels_sql = """SELECT DISTINCT referral_id, referral_at, label
        FROM user_referrals LEFT JOIN @query(staff_labels) USING (referral_id)"""
    assert_same_result(
        scores_df.drop("risk"),
        run_sql(expand_macros(SPLIT_SQL.format(labelled=labels_sql)), sample),
    )
    rows = collect_sorted_scores(scores_df)
    test_rows = rows[rows.split == "test"]
    auc = roc_auc(test_rows.label, test_rows.risk)
    assert auc > 0.8 and rows.risk.between(0, 1).all()
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics["auc"] == pytest.approx(auc, abs=0.01)

    tables = open_tables(spark, sample)
    is_held_out = F.col("referral_id").isin(*test_rows.referral_id)
    flipped_label = F.when(is_held_out, ~F.col("is_fraud")).otherwise(F.col("is_fraud"))
    reviews_df = tables["referral_reviews"].withColumn("is_fraud", flipped_label)
    rerun_df = learning.fraud_risk_model(
        spark, tables.replacing(referral_reviews=reviews_df)
    )
    np.testing.assert_allclose(
        collect_sorted_scores(rerun_df).risk, rows.risk, atol=1e-6
    )


def test_conversion_ranks_held_out_successes_without_target_leakage(spark, sample):
    scores_df = learning.referral_conversion_model(spark, sample)
    labels_sql = """SELECT referral_id, referral_at, CASE @fold(referral_status)
        WHEN 'berhasil' THEN true WHEN 'tidak berhasil' THEN false END AS label
        FROM @query(enrich_referrals)"""
    assert_same_result(
        scores_df.drop("success_chance"),
        run_sql(expand_macros(SPLIT_SQL.format(labelled=labels_sql)), sample),
    )
    rows = collect_sorted_scores(scores_df)
    test_rows = rows[rows.split == "test"]
    assert roc_auc(test_rows.label, test_rows.success_chance) > 0.7

    tables = open_tables(spark, sample)
    masked_df = tables["user_referrals"].drop(
        "referral_reward_id", "transaction_id", "updated_at"
    )
    masked_status = F.expr(f"if({IS_HELD_OUT}, NULL, user_referral_status_id)")
    referrals_df = masked_df.withColumn("user_referral_status_id", masked_status)
    rerun_df = learning.referral_conversion_model(
        spark, tables.replacing(user_referrals=referrals_df)
    )
    np.testing.assert_allclose(
        collect_sorted_scores(rerun_df).success_chance, rows.success_chance, atol=1e-6
    )


def test_segmentation_converges_to_compact_clusters(spark, sample, tmp_path):
    segments_df = learning.referrer_segments(spark, sample, str(tmp_path))
    features_sql = """
        SELECT referrer_id, count(*) AS referrals, avg(successful::INT) AS success_rate,
               1 - avg(is_business_logic_valid::INT) AS invalid_rate,
               count(transaction_id) / count(*) AS claim_rate
        FROM @query(classified_referrals) WHERE referrer_id IS NOT NULL GROUP BY 1"""
    assert_same_result(
        segments_df.drop("segment"), run_sql(expand_macros(features_sql), sample)
    )

    rows = segments_df.toPandas()
    points = np.c_[
        np.log(rows.referrals), rows.success_rate, rows.invalid_rate, rows.claim_rate
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[rows.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert squared_distances[rows.index, rows.segment].sum() <= (points**2).sum() / 2
    assert spark.read.parquet(
        str(tmp_path / "segments")
    ).toPandas().referrers.sum() == len(rows)


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    referrals = [
        {"referral_id": name, "referrer_id": name[0]} for name in ("a", "b", "c1", "c2")
    ]
    rows = learning.referrer_segments(
        spark, make_tables(spark, user_referrals=referrals)
    ).collect()
    segments = {row["referrer_id"]: row["segment"] for row in rows}
    assert segments["a"] == segments["b"] != segments["c"]


def test_forecast_beats_baseline_without_lookahead(spark):
    data_dir = sample_folder("sf0.1")
    forecast_df = learning.club_volume_forecast(spark, data_dir)
    counts_sql = """
        WITH dated AS (
            SELECT referrer_homeclub AS club, referral_at::DATE - DATE '2026-03-01' AS day
            FROM @query(enrich_referrals) WHERE club IS NOT NULL
        ), ahead AS (
            SELECT club, unnest(range(28)) AS day,
                   count(*) FILTER (dated.day >= -28) / 28 AS baseline
            FROM dated WHERE dated.day < 0 GROUP BY club
        )
        SELECT club, DATE '2026-03-01' + day::INT AS forecast_date, count(dated.day) AS actual,
               baseline
        FROM ahead LEFT JOIN dated USING (club, day) GROUP BY ALL"""
    assert_same_result(
        forecast_df.drop("forecast"), run_sql(expand_macros(counts_sql), data_dir)
    )

    rows = forecast_df.orderBy("club", "forecast_date").toPandas()
    errors = {
        name: ((rows[name] - rows.actual) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < 0.8 * errors["baseline"]
    history = open_tables(spark, data_dir).referrals_where("referral_at < '2026-03-01'")
    rerun = (
        learning.club_volume_forecast(spark, history)
        .orderBy("club", "forecast_date")
        .toPandas()
    )
    np.testing.assert_allclose(rerun.forecast, rows.forecast, rtol=1e-6)


def test_forecast_is_robust_to_single_day_outlier(spark):
    regular_timestamps = [
        datetime(2026, 2, 28) - timedelta(days=n // 4) for n in range(800)
    ]
    timestamps = regular_timestamps + [datetime(2026, 1, 20)] * 400
    tables = make_tables(
        spark,
        user_referrals=[
            {"referral_id": str(n), "referrer_id": "u", "referral_at": ts}
            for n, ts in enumerate(timestamps)
        ],
        user_logs=[{"id": 1, "user_id": "u", "homeclub": "NORTH"}],
    )
    assert (
        learning.club_volume_forecast(spark, tables)
        .toPandas()
        .forecast.between(3.5, 4.5)
        .all()
    )


def test_forecast_uses_history_older_than_one_year(spark):
    timestamps = [datetime(2025, 2, 20) - timedelta(days=n // 3) for n in range(600)]
    tables = make_tables(
        spark,
        user_referrals=[
            {"referral_id": str(n), "referrer_id": "u", "referral_at": ts}
            for n, ts in enumerate(timestamps)
        ],
        user_logs=[{"id": 1, "user_id": "u", "homeclub": "NORTH"}],
    )
    forecast = learning.club_volume_forecast(spark, tables).toPandas().forecast
    assert forecast.between(0, 0.1, inclusive="neither").all()


@pytest.mark.parametrize(
    "last_seen", [datetime(1800, 1, 1), datetime(2020, 1, 1), datetime(2026, 2, 28)]
)
def test_forecast_is_bounded_with_sparse_history(spark, last_seen):
    tables = make_tables(
        spark,
        user_referrals=[
            {"referral_id": "r", "referrer_id": "u", "referral_at": last_seen}
        ],
        user_logs=[{"id": 1, "user_id": "u", "homeclub": "NORTH"}],
    )
    rows = learning.club_volume_forecast(spark, tables).toPandas()
    assert len(rows) == 28 and rows.forecast.between(0, 1.5).all()


def test_anomaly_scores_detect_staff_confirmed_fraud(spark, sample):
    scores = (
        learning.referrer_anomaly_scores(spark, sample)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert list(scores.anomaly_rank) == list(range(1, len(scores) + 1))
    assert scores.anomaly_score.is_monotonic_decreasing
    labels_sql = "SELECT referrer_id, label FROM user_referrals NATURAL JOIN @query(staff_labels)"
    labelled_scores = (
        run_sql(expand_macros(labels_sql), sample).to_pandas().merge(scores)
    )
    assert roc_auc(labelled_scores.label, labelled_scores.anomaly_score) > 0.75


def test_referral_burst_on_one_phone_is_top_anomaly(spark):
    def make_referral(index, referrer, phone, interval):
        ts = datetime(2025, 1, 1) + index * interval
        columns = ("referral_id", "referrer_id", "referee_phone", "referral_at")
        return dict(zip(columns, (f"{referrer}-{index}", referrer, phone, ts)))

    normal = [
        make_referral(n, f"u{n % 30}", f"p{n}", timedelta(days=1)) for n in range(150)
    ]
    burst = [
        make_referral(n, "farmer", "recycled", timedelta(minutes=1)) for n in range(6)
    ]
    tables = make_tables(spark, user_referrals=normal + burst)
    flagged = (
        learning.referrer_anomaly_scores(spark, tables)
        .where("anomaly_score > 0")
        .collect()
    )
    assert [(row["referrer_id"], row["anomaly_rank"]) for row in flagged] == [
        ("farmer", 1)
    ]


def test_payment_shared_with_unattributed_referral_counts_as_reused(spark):
    claims = [(f"r{n}", f"u{n}", f"t{n}") for n in range(20)] + [("orphan", None, "t0")]
    columns = ("referral_id", "referrer_id", "transaction_id")
    tables = make_tables(
        spark,
        user_referrals=[dict(zip(columns, claim)) for claim in claims],
        paid_transactions=[(f"t{n}",) for n in range(20)],
    )
    flagged = (
        learning.referrer_anomaly_scores(spark, tables)
        .where("anomaly_score > 0")
        .collect()
    )
    assert [(row["referrer_id"], row["top_habit"]) for row in flagged] == [
        ("u0", "reused_payments")
    ]


def test_identity_resolution_handles_shared_phones_previous_phones_and_two_typos(spark):
    # All names and phones are synthetic. Each tuple is (referral ID, name, phone).
    records = [
        ("former", "Lio Varnek", "old"),
        ("spelled", "Mira Tovelan", "home"),
        ("mistyped", "Mora Tovelam", "home"),
        *(
            (f"relative{n}", name, "home")
            for n, name in enumerate(["Oren Dask", "Pia Lund"])
        ),
    ]
    block_sizes = (3, 4, 30, 31, 32, 60)
    for size in block_sizes:
        names = [md5(f"{size} {n}".encode()).hexdigest()[:12] for n in range(size)]
        records += [
            (f"{size}-{n}", name, f"desk{size}") for n, name in enumerate(names)
        ]
        records.append((f"{size}-again", names[0], f"desk{size}"))
    columns = ("referee_id", "referral_id", "referee_name", "referee_phone")
    tables = make_tables(
        spark,
        user_referrals=[dict(zip(columns, (record[0], *record))) for record in records],
        user_logs=[
            (1, "member", "Lio Varnek", "old"),
            (2, "member", "Lio Varnek", "new"),
        ],
    )
    resolved_rows = learning.referee_identity_resolution(spark, tables).collect()
    person_ids = {row["record_id"]: row["person_id"] for row in resolved_rows}
    matches = [("former", "member"), ("spelled", "mistyped")]
    matches += [(f"{size}-0", f"{size}-again") for size in block_sizes]
    assert all(person_ids[left] == person_ids[right] for left, right in matches)
    assert (
        len(set(person_ids.values())) + len(matches)
        == len(resolved_rows)
        == len(records) + 1
    )


def test_identity_resolution_links_misspellings_but_not_households_or_namesakes(
    spark, tmp_path
):
    # All names and phones are synthetic. Each tuple is (referral ID, referee ID, name, phone).
    records = [
        ("ring1", "id1", "Mira Tovelan", "111"),
        ("ring2", "id2", " MIRA TOVELAM", "111"),
        ("ring3", None, "mira tovelan", "111"),
        ("moved", "id2", "M. Tovelan", "999"),
        ("household", "id3", "Oren Tovelan", "111"),
        ("namesake", "id4", "Mira Tovelan", "222"),
        ("blank1", None, "Nan", None),
        ("blank2", None, "Nan", None),
        *((f"desk{n}", f"guest{n}", f"guest number {n}", "desk") for n in range(40)),
        *(
            (f"named{n}", f"regular{n}", f"regular {n}" * 2, f"own{n}")
            for n in range(30)
        ),
        *(
            (f"nameless{n}", f"regular{n}" if n else "new", None, f"own{n}")
            for n in range(30)
        ),
    ]
    columns = ("referral_id", "referee_id", "referee_name", "referee_phone")
    tables = make_tables(
        spark,
        user_referrals=[dict(zip(columns, record)) for record in records],
        user_logs=[
            {"id": 1, "user_id": "member", "name": "Mira Tovlan", "phone_number": "111"}
        ],
        lead_logs=[{"id": 1, "lead_id": "id2"}],
    )
    resolved_rows = learning.referee_identity_resolution(
        spark, tables, str(tmp_path)
    ).collect()
    assert spark.read.parquet(str(tmp_path / "people")).count() == len(resolved_rows)
    person_ids = {row["record_id"]: row["person_id"] for row in resolved_rows}
    linked_ids = {
        record_id for record_id in person_ids if person_ids[record_id] == "id1"
    }
    assert linked_ids == {"ring1", "ring2", "ring3", "moved", "member", "id2"}
    assert person_ids["blank1"] != person_ids["blank2"]
    assert len({person_ids[f"desk{n}"] for n in range(40)}) == 40
    # The other "regular" pairs train the model to match a null name on an unshared phone.
    assert person_ids["nameless0"] == person_ids["named0"]


def test_fraud_ring_with_distinct_ids_resolves_to_one_person(spark):
    # All names and phones are synthetic. Each ring has its own phone and six name variants.
    records = [
        (
            f"{ring}-{n}",
            f"{md5(bytes([ring])).hexdigest()[:10]}{'uvwxyz'[n % 6]}",
            str(ring),
        )
        for ring in range(40)
        for n in range(12)
    ]
    columns = ("referee_id", "referral_id", "referee_name", "referee_phone")
    referrals = [dict(zip(columns, (record[0], *record))) for record in records]
    resolved_df = learning.referee_identity_resolution(
        spark, make_tables(spark, user_referrals=referrals)
    )
    assert {row.person_records for row in resolved_df.collect()} == {12}


def people_by_referral(spark, records):
    """Resolve (referral ID, name, phone) records to person IDs, using distinct referee IDs."""
    columns = ("referee_id", "referral_id", "referee_name", "referee_phone")
    referrals = [dict(zip(columns, (record[0], *record))) for record in records]
    tables = make_tables(spark, user_referrals=referrals)
    resolved_rows = learning.referee_identity_resolution(spark, tables).collect()
    return {row["record_id"]: row["person_id"] for row in resolved_rows}


def test_third_variant_does_not_prevent_similar_names_from_matching(spark):
    # All names and phones are synthetic. The third name shares most letters with the similar pair.
    long_name = "annalise maribel von {} tovelan of upper varnek".format
    triples = [
        ("mira tovelan", "mora tovelam", "mra toxyvela"),
        (long_name("oren"), long_name("oran"), long_name("pialund")),
    ]
    # Use enough phones to cover all six hash orderings of each triple.
    phones = {f"{i}-{n}": triple for i, triple in enumerate(triples) for n in range(40)}
    records = [
        (f"{phone}-{n}", phones[phone][n], phone) for phone in phones for n in range(3)
    ]
    assert people_by_referral(spark, records) == {
        f"{phone}-{n}": f"{phone}-{first}"
        for phone in phones
        for n, first in enumerate((0, 0, 2))
    }


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_many_name_variants_resolve_to_one_person_regardless_of_table_size(
    spark, unrelated
):
    # All names and phones are synthetic. In the chain, only neighbouring variants are similar.
    variants = {
        "ring": [
            f"mira tovel{vowel}{consonant}"
            for vowel in "aeiou"
            for consonant in "klmnrs"
        ],
        "chain": ["oren dask" + "a" * n for n in range(150)],
    }
    records = [
        (f"{phone}{n}", name, phone)
        for phone in variants
        for n, name in enumerate(variants[phone])
    ]
    expected = {referral_id: f"{phone}0" for referral_id, _, phone in records}
    non_matches = [("relative", "pia lund", "ring")]
    non_matches += [(f"other{n}", f"stranger {n}", f"own{n}") for n in range(unrelated)]
    # When many distinct names share a phone, two similar names are treated as a coincidence.
    guests = [
        f"{first * 4} {last * 4}" for first in "abcdefghij" for last in "klmnopqrst"
    ]
    non_matches += [
        (name, name, "desk") for name in (*guests, "lio varnek", "leo varnek")
    ]
    expected |= {referral_id: referral_id for referral_id, _, _ in non_matches}
    assert people_by_referral(spark, records + non_matches) == expected


def test_unrelated_records_do_not_affect_matches_on_shared_phones(spark):
    # All names and phones are synthetic. Each phone has two similar names plus num_others more.
    names = [
        f"{first * 4} {last * 4}" for first in "abcdefghij" for last in "klmnopqrst"
    ]
    records = [
        (f"{num_others}-{n}", name, f"phone{num_others}")
        for num_others in (5, 15, 25, 35, 45, 90)
        for n, name in enumerate(["budi santoso", "budi santosa", *names[:num_others]])
    ]
    unrelated_records = [(f"other{n}", f"stranger {n}", f"own{n}") for n in range(5000)]
    baseline = people_by_referral(spark, records)
    assert (
        baseline.items()
        <= people_by_referral(spark, records + unrelated_records).items()
    )
    assert baseline["5-0"] == baseline["5-1"] and baseline["90-0"] != baseline["90-1"]


def test_numbered_guests_on_shared_phone_do_not_cause_candidate_pair_explosion(
    spark, tmp_path
):
    # All names and phones are synthetic.
    guests = [
        {"referral_id": str(n), "referee_name": f"guest {n}", "referee_phone": "desk"}
        for n in range(4000)
    ]
    tables = make_tables(spark, user_referrals=guests)
    resolved_df = learning.referee_identity_resolution(spark, tables, str(tmp_path))
    assert resolved_df.select("person_id").distinct().count() == 4000
    assert (
        sum(row.pairs for row in spark.read.parquet(f"{tmp_path}/evidence").collect())
        < 4000
    )


def test_identity_resolution_precision_and_recall_on_masked_ids(spark, sample):
    tables = open_tables(spark, sample)
    masked_id = F.expr(
        "if(crc32(referral_id) % 5 = 0, 'masked-' || referral_id, referee_id)"
    )
    masked_df = tables["user_referrals"].withColumn("referee_id", masked_id)
    resolved_df = learning.referee_identity_resolution(
        spark, tables.replacing(user_referrals=masked_df)
    )
    # Exclude leads, which have no name or phone to match on.
    records = resolved_df.where(
        "known_id IS NOT NULL AND record_kind != 'lead'"
    ).collect()

    true_ids = {
        row["referral_id"]: row["referee_id"]
        for row in read_rows(sample, "user_referrals")
    }
    person_ids = {row["known_id"]: row["person_id"] for row in records}
    known_people = {
        person_id
        for known_id, person_id in person_ids.items()
        if not known_id.startswith("masked-")
    }
    cases = [
        (person_ids[f"masked-{referral_id}"], person_ids[referee_id])
        for referral_id, referee_id in true_ids.items()
        if f"masked-{referral_id}" in person_ids and referee_id in person_ids
    ]
    true_positives = sum(predicted == expected for predicted, expected in cases)
    assert len(cases) > 200
    assert true_positives >= 0.85 * len(cases)
    assert true_positives >= 0.95 * sum(
        predicted in known_people for predicted, _ in cases
    )


@pytest.mark.parametrize("name", learning.__all__)
def test_jobs_handle_edge_case_and_empty_tables(spark, odd, empty, name):
    job = getattr(learning, name)
    rows = job(spark, odd).toPandas()
    assert len(rows) and np.isfinite(rows.select_dtypes("number").to_numpy(float)).all()
    assert job(spark, empty).count() == 0
