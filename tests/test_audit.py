"""End-to-end tests for the audit, from CSV input to output files."""

import random
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_specification,
    counting_shuffle,
    make_tables,
    get_physical_plan,
    read_csv_records,
    collect_sorted_rows,
    run_sql,
    sample_folder,
)
from vouchlens.operators import joins
from vouchlens.plans import audit, steps
from vouchlens.plans.audit import run
from vouchlens.plans.audit.layout import REPORT_SCHEMA
from vouchlens.plans.audit.versions import resolve_version_conflicts
from vouchlens.plans.quality import profile_catalog
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS
from vouchlens.sources import csv_folder, text_files
from vouchlens.sources.csv_files import CsvTable
from vouchlens.sources.csv_folder import read_csv_folder, write_csv_table
from vouchlens.sources.tables import open_tables
from vouchlens.specs import expand_macros


@pytest.fixture(scope="module")
def odd_csv(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd_csv"))
    for table in AUDIT_FILES:
        write_csv_table(open_tables(spark, odd)[table], folder, table)
    return folder


def test_run_writes_three_outputs_and_rerun_overwrites_them(
    spark, odd, odd_csv, tmp_path
):
    audit.referral_audit_run(spark, odd_csv, str(tmp_path), quota=900)
    sizes_df = audit.referral_audit_run(spark, odd_csv, str(tmp_path), quota=400)
    assert collect_sorted_rows(sizes_df) == [
        ("data_dictionary", 24, 6),
        ("final_output", 400, 24),
        ("profiling_report", 44, 6),
    ]
    expected = run_sql(
        expand_macros(
            """SELECT referral_id, referee_name, referrer_homeclub, business_logic_reason
            FROM @query(referral_details) JOIN @query(priority_positions) USING (referral_id)
            ORDER BY list_position LIMIT 400"""
        ),
        odd,
    )
    report = read_csv_records(tmp_path / "final_output")
    assert list(report[0]) == list(REPORT_SCHEMA)
    assert [{name: row[name] for name in expected.column_names} for row in report] == (
        expected.to_pylist()
    )
    dictionary = read_csv_records(tmp_path / "data_dictionary")
    assert [entry["column"] for entry in dictionary] == list(REPORT_SCHEMA)


def test_profile_is_written_even_if_report_fails(spark, odd_csv, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(run, "referral_report", fail)
    with pytest.raises(RuntimeError):
        audit.referral_audit_run(spark, odd_csv, str(tmp_path))
    assert len(read_csv_records(tmp_path / "profiling_report")) == 44


def test_missing_referrals_file_fails_run_after_writing_profile(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_referrals.csv"):
        audit.referral_audit_run(spark, str(tmp_path), str(tmp_path / "out"))
    profile = read_csv_records(tmp_path / "out" / "profiling_report")
    assert [(row["column"], row["num_rows"]) for row in profile] == [("", "0")] * 7


def test_csv_input_gives_the_same_audit_as_parquet(strained, odd, odd_csv):
    details_df = audit.referral_details(strained, read_csv_folder(strained, odd_csv))
    assert_matches_specification(details_df, "referral_details", odd)


def test_uses_exported_grant_time_and_reward_days_when_present(spark, tmp_path):
    files = {
        "user_referrals.csv": "referral_id,referral_reward_id,referral_source\nr,1,Lead",
        "referral_rewards.csv": "id,reward_value,num_reward_days\n1,50 points,10",
        "user_referral_logs.csv": "id,user_referral_id,reward_granted_at\n1,r,2025-01-01T20:00:00Z",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    row = audit.referral_report(spark, read_csv_folder(spark, str(tmp_path))).first()
    assert (row["reward_value"], row["num_reward_days"]) == (50, 10)
    assert row["reward_granted_at"] == datetime(2025, 1, 2, 3)
    assert (row["referral_source_category"], row["referral_status"]) == (
        "Unknown",
        "Unknown",
    )


@pytest.fixture(scope="module")
def sample_csv(spark, sample, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sample_csv"))
    for table in AUDIT_FILES:
        write_csv_table(open_tables(spark, sample)[table], folder, table)
    return folder


@pytest.fixture
def scans(monkeypatch):
    """Record the file name each time a text file is read."""
    file_names, read_lines = [], text_files.read_lines

    def read_lines_spy(session, pattern, **options):
        file_names.append(pattern.rpartition("/")[2])
        return read_lines(session, pattern, **options)

    monkeypatch.setattr(text_files, "read_lines", read_lines_spy)
    return file_names


@pytest.fixture
def stored(monkeypatch):
    """Record the columns of each CSV table that is materialized."""
    materialized_columns = []
    materialize = CsvTable.stored

    def stored_spy(table):
        df = materialize(table)
        materialized_columns.append(df.columns)
        return df

    monkeypatch.setattr(CsvTable, "stored", stored_spy)
    return materialized_columns


@pytest.fixture
def large(monkeypatch):
    """Treat every CSV table as large."""
    monkeypatch.setattr(csv_folder, "_SMALL_TABLE_BYTES", 0)


def test_report_on_large_edge_case_files_matches_specification(
    strained, odd, odd_csv, large
):
    report_df = audit.referral_report(strained, read_csv_folder(strained, odd_csv))
    assert_matches_specification(report_df, "referral_report", odd)


@pytest.mark.parametrize(
    ("job", "read_twice"),
    [(profile_catalog, []), (audit.referral_report, ["user_referrals"])],
)
def test_large_file_is_parsed_once_and_materialized_only_if_reused(
    spark, sample, sample_csv, scans, stored, large, job, read_twice
):
    assert_matches_specification(
        job(spark, read_csv_folder(spark, sample_csv)), job.__name__, sample
    )
    assert sorted(scans) == sorted(AUDIT_FILES.values())
    assert stored == [list(TABLE_SCHEMAS[table]) for table in read_twice]


def test_multiline_field_reprocesses_only_the_affected_table(spark, tmp_path, stored):
    (tmp_path / "user_referrals.csv").write_text("referral_id\nr1\nr2")
    (tmp_path / "user_logs.csv").write_text('id,name\n1,"two\n2,lines"\n3,plain')
    profile_df = profile_catalog(spark, read_csv_folder(spark, str(tmp_path)))
    counts_df = profile_df.filter("column IN ('name', 'referral_id')").select(
        "num_rows", "distinct_count"
    )
    assert collect_sorted_rows(counts_df) == [(2, 2), (2, 2)] and stored == [
        list(TABLE_SCHEMAS["user_logs"])
    ]


def test_malformed_lookup_file_fails_report_before_writing_output(
    spark, tmp_path, large
):
    (tmp_path / "user_referrals.csv").write_text("referral_id,referrer_id\nr1,u1")
    # Deliberately malformed: the quoted field is unterminated.
    (tmp_path / "user_logs.csv").write_text('id,user_id,name\n1,u1,"cut')
    with pytest.raises(ValueError, match="line 2 of .*user_logs.csv"):
        audit.referral_report(
            spark, read_csv_folder(spark, str(tmp_path)), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_run_reads_each_file_once(spark, sample_csv, scans):
    audit.referral_audit_run(spark, sample_csv)
    assert sorted(name for name in scans if name.endswith(".csv")) == sorted(
        AUDIT_FILES.values()
    )
    # Subsequent reads of a table use its typed Parquet copy.
    plan = get_physical_plan(read_csv_folder(spark, sample_csv)["user_referrals"])
    assert "FileScan parquet" in plan and "FileScan text" not in plan


@pytest.mark.parametrize("step", [1, -1])
def test_numbers_one_version_per_id_and_reports_null_ids(spark, tmp_path, caplog, step):
    rows = [
        "r1,2025-01-01,old",
        "r1,2025-01-05,new",
        "null,2025-01-02,nobody",
        "r2,2025-01-03,only",
    ]
    lines = ["referral_id,referral_at,referee_id", *rows[::step], rows[0]]
    (tmp_path / "user_referrals.csv").write_text("\n".join(lines))
    tables = read_csv_folder(spark, str(tmp_path))
    output = tmp_path / "out"
    for job in (audit.referral_report, audit.referral_details):
        numbered_df = job(spark, tables, str(output)).select(
            "referral_details_id", "referee_id"
        )
        assert collect_sorted_rows(numbered_df) == [(1, "only"), (2, "new")]
    resolved_df = resolve_version_conflicts(tables, str(output))["user_referrals"]
    assert collect_sorted_rows(resolved_df.select("referee_id", "versions")) == [
        ("new", 2),
        ("only", 1),
    ]
    quarantined_rows = read_csv_records(output / "unidentified_referrals")
    assert [row["referee_id"] for row in quarantined_rows] == ["nobody"]
    assert "1 referral rows have no id" in caplog.text


def test_stacked_export_counts_versions_and_flags_report_rows(spark, tmp_path):
    rows = [
        "pending,2025-01-01,1,null",
        "pending,2025-01-09,2,7",
        "updated,2025-01-05,2,8",
        "updated,2025-01-05,2,9",
        "updated,2025-01-05,2,9",
        "copied,2025-01-03,2,null",
        "copied,2025-01-03,2,null",
    ]
    header = "referral_id,referral_at,user_referral_status_id,update_id"
    (tmp_path / "user_referrals.csv").write_text("\n".join([header, *rows]))
    (tmp_path / "user_referral_statuses.csv").write_text(
        "id,description\n1,Menunggu\n2,Berhasil"
    )
    audit_df = audit.stacked_exports_audit(spark, str(tmp_path), quota=2)
    assert collect_sorted_rows(
        audit_df.select("referral_id", "update_id", "versions", "in_report")
    ) == [
        ("copied", None, 1, False),
        ("pending", None, 2, True),
        ("updated", 9, 2, True),
    ]


def write_wide_export(folder, *extra_lines):
    """Write an export whose size is dominated by referee names; return the names by referral id."""
    # Use random synthetic names so that they do not compress.
    rng = random.Random(0)
    names = {f"r{n}": rng.randbytes(2000).hex() for n in range(300)}
    files = {
        "user_referrals": [
            "referral_id,referee_name,referrer_id,referee_id,transaction_id,referral_at",
            *(f"{key},{name},u,l,t,2025-01-01" for key, name in names.items()),
            *extra_lines,
        ],
        "user_logs": ["id,user_id,homeclub", "1,u,North"],
        "lead_logs": ["id,lead_id", "1,l"],
        "paid_transactions": ["transaction_id,transaction_status", "t,PAID"],
    }
    for table, lines in files.items():
        (folder / AUDIT_FILES[table]).write_text("\n".join(lines))
    return names


def test_stacked_export_shuffles_full_rows_once(strained, tmp_path):
    names = write_wide_export(tmp_path, "r7,Newer,u,l,t,2025-01-02") | {"r7": "Newer"}
    with counting_shuffle(strained) as shuffle_metrics:
        audit_df = audit.stacked_exports_audit(strained, str(tmp_path), quota=2)
    columns = ("referral_id", "lower(referee_name)", "referrer_homeclub", "versions")
    assert collect_sorted_rows(audit_df.selectExpr(*columns)) == sorted(
        (key, name.lower(), "North", 2 if key == "r7" else 1)
        for key, name in names.items()
    )
    assert 0 < shuffle_metrics["bytes"] < 1.6 * sum(map(len, names.values()))


def test_conflict_prefilter_false_positives_keep_their_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 2)
    rows = [(f"r{n:02}", datetime(2025, 1, 1), "first") for n in range(20)]
    tables = make_tables(
        spark, user_referrals=[*rows, *rows, ("r00", datetime(2025, 1, 2), "new")]
    )
    resolved_df = resolve_version_conflicts(tables, str(tmp_path)).referrals
    assert collect_sorted_rows(
        resolved_df.select("referral_id", "referee_id", "versions")
    ) == [
        ("r00", "new", 2),
        *((key, "first", 1) for key, _, _ in rows[1:]),
    ]


def test_extended_export_shuffles_full_rows_once(strained, tmp_path):
    names = write_wide_export(tmp_path, *["copied,Twice,u,NA,N/A,NULL"] * 2)
    with counting_shuffle(strained) as shuffle_metrics:
        audit_df = audit.audit_extended_export(strained, str(tmp_path))
    columns = (
        "referral_id",
        "lower(referee_name)",
        "referrer_homeclub",
        "transaction_status",
    )
    assert collect_sorted_rows(audit_df.selectExpr(*columns)) == [
        ("copied", "twice", "North", ""),
        *sorted((key, name, "North", "PAID") for key, name in names.items()),
    ]
    assert 0 < shuffle_metrics["bytes"] < 1.6 * sum(map(len, names.values()))


def test_extended_export_parses_quoted_null_markers_as_null(spark, tmp_path):
    rows = ['quoted,"NA",1', "bare,N/A,1", 'padded," NA",1']
    header = "referral_id,transaction_id,referral_reward_id,user_referral_status_id"
    (tmp_path / "user_referrals.csv").write_text(
        "\n".join([header, *(f"{row},2" for row in rows)])
    )
    (tmp_path / "user_referral_statuses.csv").write_text("id,description\n2,Berhasil")
    (tmp_path / "referral_rewards.csv").write_text("id,reward_value\n1,7 days")
    audit_df = audit.audit_extended_export(spark, str(tmp_path))
    assert collect_sorted_rows(
        audit_df.select("referral_id", "transaction_id", "business_logic_reason")
    ) == [
        ("bare", None, "invalid_cond_2_reward_positive_no_transaction"),
        ("padded", " NA", "unknown_invalid_or_unmatched_rules"),
        ("quoted", None, "invalid_cond_2_reward_positive_no_transaction"),
    ]


def test_dedupe_keeps_latest_payment_then_latest_referral(spark):
    versions = [
        ("paid", "wins", 1, "late"),
        ("paid", "paid earlier", 2, "early"),
        ("paid", "unpaid", 3, None),
        ("unpaid", "older", 1, None),
        ("unpaid", "wins", 2, "unknown"),
        ("unpaid", "undated", None, None),
    ]
    columns = ("referral_id", "referee_id", "referral_at", "transaction_id")
    tables = make_tables(
        spark,
        user_referrals=[
            dict(
                zip(
                    columns,
                    (referral_id, referee_id, day and datetime(2025, 1, day), txn_id),
                )
            )
            for referral_id, referee_id, day, txn_id in versions
        ],
        paid_transactions=[
            ("early", "PAID", datetime(2025, 2, 1)),
            ("late", "PAID", datetime(2025, 3, 1)),
        ],
    )
    deduped_df = steps.dedupe_referrals(spark, tables).select(
        "referral_id", "referee_id"
    )
    assert collect_sorted_rows(deduped_df) == [("paid", "wins"), ("unpaid", "wins")]


def test_referrals_file_may_include_optional_and_undeclared_columns(spark, tmp_path):
    files = {
        "user_referrals.csv": "referral_id,referral_reward_id,referral_source,transaction_id,"
        "source_category,num_reward_days,reward_value\nr,1,Lead,NULL,Walk-in,3.0,unknown",
        "referral_rewards.csv": "id,reward_value\n1,7 days",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    output = tmp_path / "out"
    audit.referral_audit_run(
        spark, str(tmp_path), output, missing=["NULL"], profile_undeclared=True
    )
    (row,) = read_csv_records(output / "final_output")
    columns = (
        "referral_source_category",
        "num_reward_days",
        "reward_value",
        "transaction_id",
    )
    assert [row[name] for name in columns] == ["Walk-in", "3", "7.0", ""]
    profiled_columns = [
        row["column"] for row in read_csv_records(output / "profiling_report")
    ]
    assert profiled_columns.count("reward_value") == 2


def test_data_dictionary_counts_match_report(spark, sample):
    expected = run_sql(
        expand_macros("""WITH profiled AS @query(referral_report)
            SELECT * EXCLUDE (dtype) FROM @query(column_profile)"""),
        sample,
    )
    dictionary_df = audit.data_dictionary(spark, sample)
    assert collect_sorted_rows(
        dictionary_df.drop("description", "data_type")
    ) == collect_sorted_rows(expected)
    types = {
        row["column"]: row["data_type"]
        for row in dictionary_df.collect()
        if row["description"]
    }
    assert len(types) == 24
    assert (types["num_reward_days"], types["reward_value"]) == ("INTEGER", "NUMERIC")


def test_data_dictionary_lists_all_columns_for_empty_report(spark, empty):
    counts_df = audit.data_dictionary(spark, empty).select(
        "num_rows", "null_count", "distinct_count"
    )
    assert collect_sorted_rows(counts_df) == [(0, 0, 0)] * 24


def test_club_reports_are_partitioned_by_club(spark, odd, tmp_path):
    report_rows = audit.club_month_reports(spark, odd, str(tmp_path)).collect()
    club_by_referral = {row["referral_id"]: row["club"] for row in report_rows}
    partitions = [
        read_csv_records(path)
        for path in (tmp_path / "club_lists").glob("club_folder=*")
    ]
    assert all(
        len({club_by_referral[row["referral_id"]] for row in rows}) == 1
        for rows in partitions
    )
    assert (len(partitions), sum(map(len, partitions))) == (
        len(set(club_by_referral.values())),
        len(report_rows),
    )


def test_percentage_quota_has_no_floating_point_error(spark):
    folder = sample_folder("sf0.001")
    referrals_df = (
        open_tables(spark, folder).referrals.orderBy("referral_id").limit(100)
    )
    tables = open_tables(spark, folder).replacing(user_referrals=referrals_df)
    assert audit.tiered_quota(spark, tables, percent=57).count() == 57
