"""Tests for the outputs of jobs that process file drops. All malformed lines are synthetic."""

from tests.support import make_tables, read_csv_records, collect_sorted_rows
from vouchlens.plans import exports
from vouchlens.sources.versioned import VersionedTable


def delivered(spark, files):
    rows = [
        (drop_id, file_name, line_no, text)
        for (drop_id, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_tables(spark, export_lines=rows)


def test_each_malformed_line_type_is_quarantined_with_raw_text(spark, tmp_path):
    files = {
        (1, "a.csv"): ["\ufeffx,y", "1,2", "", "x,y", '1,"2', "1,2,3"],
        (1, "b.csv"): ['x,"x"', ""],
    }
    validated_df = exports.validate_export_lines(
        spark, delivered(spark, files), str(tmp_path)
    )
    assert collect_sorted_rows(
        validated_df.filter("num_fields > 0").select("outcome", "num_fields")
    ) == [
        ("field_count", 3),
        ("ok", 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (1, "a.csv", 3, "", "blank"),
        (1, "a.csv", 4, "x,y", "repeated_header"),
        (1, "a.csv", 5, '1,"2', "bad_quotes"),
        (1, "a.csv", 6, "1,2,3", "field_count"),
        (1, "b.csv", 2, "", "bad_header"),
    ]


def test_reingesting_a_drop_overwrites_only_that_drop(spark, tmp_path):
    initial_files = {
        (1, "user_logs.csv"): ["id", "1", "2", "3,x"],
        (2, "user_logs.csv"): ["id", "7", '"'],
    }
    exports.ingest_member_files(spark, delivered(spark, initial_files), str(tmp_path))
    corrected_tables = delivered(spark, {(1, "user_logs.csv"): ["id", "3"]})
    ingested_df = exports.ingest_member_files(spark, corrected_tables, str(tmp_path))
    assert collect_sorted_rows(ingested_df.select("drop_id", "id")) == [(1, 3), (2, 7)]
    quarantine_df = VersionedTable.open(
        spark, str(tmp_path / "user_logs_quarantine")
    ).read()
    assert collect_sorted_rows(quarantine_df.select("drop_id", "outcome")) == [
        (2, "bad_quotes")
    ]


def test_drops_are_audited_independently_and_unusable_drops_are_listed(spark, tmp_path):
    referrals = ["referral_id,user_referral_status_id", "r,9", "r,1", "NA,1"]
    files = {
        (1, "user_referrals.csv"): referrals,
        (1, "user_referral_statuses.csv"): ["id,description", "1,Menunggu"],
        (2, "user_referrals.csv"): referrals,
        (3, "user_referrals.csv"): ['"referral_id', "r"],
        (4, "lead_log.csv"): ["id"],
    }
    reports_df = exports.franchise_drop_reports(
        spark, delivered(spark, files), str(tmp_path)
    )
    assert collect_sorted_rows(
        reports_df.select("drop_id", "referral_details_id", "referral_status")
    ) == [
        (1, 1, "Menunggu"),
        (2, 1, "Unknown"),
    ]
    assert len(read_csv_records(tmp_path / "reports" / "drop_id=2")) == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "drops_without_referrals"))
    ) == [(3,), (4,)]
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).first()["outcome"]
        == "bad_header"
    )


def test_file_profile_infers_narrowest_type_per_column(spark):
    lines = [
        "id,amount,is_deleted,seen,name,unused",
        '1,2,TRUE,2025-01-31,7,"NA"',
        "2.0,2.5,false,2025-01-31T10:00:00Z,seven,",
        '"NA",2,N/A,null,7,NULL',
    ]
    profile_df = exports.profile_export_files(
        spark, delivered(spark, {(1, "user_logs.csv"): lines})
    )
    actual_df = profile_df.select(
        "column", "expected", "dtype", "null_count", "distinct_count"
    )
    assert collect_sorted_rows(actual_df) == [
        ("amount", False, "double", 0, 2),
        ("id", True, "bigint", 1, 2),
        ("is_deleted", True, "boolean", 1, 2),
        ("name", True, "string", 0, 2),
        ("seen", False, "timestamp_ntz", 1, 2),
        ("unused", False, None, 3, 0),
    ]
