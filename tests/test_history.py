"""Test persisted tables with replays, out-of-order extracts and interrupted runs."""

import shutil

import pytest

from tests.support import assert_matches_specification, read_rows, collect_sorted_rows
from vouchlens.plans import history
from vouchlens.plans.audit import classify_referrals
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources.tables import open_tables


@pytest.mark.parametrize(
    "job", [history.merge_referral_updates, history.refresh_changed_verdicts]
)
def test_incremental_load_handles_out_of_order_and_replayed_extracts(
    spark, odd, tmp_path, job
):
    tables = open_tables(spark, odd)
    for batch in (2, 0, 2, 1):
        extract_df = tables["referral_updates"].filter(
            f"day(extracted_on) % 3 = {batch}"
        )
        result_df = job(
            spark, tables.replacing(referral_updates=extract_df), str(tmp_path)
        )
    assert_matches_specification(result_df, job.__name__, odd)


def test_backfill_resumes_from_incomplete_partitions(spark, sample, tmp_path):
    table_path = tmp_path / "monthly_verdicts"
    history.publish_monthly_verdicts(spark, sample, str(tmp_path))
    shutil.rmtree(table_path / "referral_month=2025-06")
    files_before = set(table_path.glob("*/*.parquet"))

    resumed_df = history.publish_monthly_verdicts(spark, sample, str(tmp_path))
    assert_matches_specification(resumed_df, "publish_monthly_verdicts", sample)
    rewritten = {
        path.parent.name for path in set(table_path.glob("*/*.parquet")) - files_before
    }
    assert rewritten == {"referral_month=2025-06", "referral_month=2026-03"}

    shutil.copytree(
        table_path / "referral_month=2025-06", table_path / "referral_month=1999-01"
    )
    with pytest.raises(RuntimeError, match="1999-01"):
        history.publish_monthly_verdicts(spark, sample, str(tmp_path))


def test_erasure_is_idempotent_and_rejects_in_place_writes(spark, sample, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    report_df = history.erase_deleted_members(spark, sample, first_dir)
    assert (
        report_df.filter("erased")
        .select("table_name", "name", "phone")
        .distinct()
        .count()
        == 3
    )
    history.erase_deleted_members(spark, first_dir, second_dir)
    for table in ("user_logs", "user_referrals", "referral_updates"):
        output_df = spark.read.parquet(f"{second_dir}/{table}.parquet")
        assert output_df.dtypes == open_tables(spark, sample)[table].dtypes
        assert collect_sorted_rows(output_df) == collect_sorted_rows(
            open_tables(spark, first_dir)[table]
        )
    with pytest.raises(ValueError, match="own input"):
        history.erase_deleted_members(spark, first_dir, first_dir)


def test_pseudonymization_removes_pii_and_preserves_verdicts(spark, sample, tmp_path):
    # The secret is a dummy value for this test.
    output_dir = str(tmp_path)
    secret = "made-up secret"
    for _ in range(2):
        history.pseudonymize_audit_inputs(spark, sample, output_dir, secret)
    assert_matches_specification(
        classify_referrals(spark, output_dir), "classify_referrals", sample
    )
    sensitive_values = {secret}
    for row in read_rows(sample, "user_referrals"):
        sensitive_values.update(
            row[name] for name in row if name.startswith(("referee", "referrer"))
        )
    for table in AUDIT_FILES:
        output_df = spark.read.parquet(f"{output_dir}/{table}.parquet")
        assert output_df.dtypes == open_tables(spark, sample)[table].dtypes
        assert sensitive_values & {
            value for row in collect_sorted_rows(output_df) for value in row
        } <= {None, ""}
    with pytest.raises(ValueError, match="own input"):
        history.pseudonymize_audit_inputs(spark, output_dir, output_dir)
