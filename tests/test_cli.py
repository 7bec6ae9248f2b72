"""Tests for the command-line interface."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import assert_matches_specification, read_csv_records
from vouchlens import cli
from vouchlens.catalog import all_jobs
from vouchlens.streaming.job import Pace


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in all_jobs())


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert (
        set(re.findall(r"^\| `(\w+)`", text, flags=re.MULTILINE)) == all_jobs().keys()
    )


def test_output_folder_defaults_to_job_name(spark, sample, tmp_path):
    path_args = ["--input", sample, "--output", str(tmp_path)]
    cli.main(["run", "review_queue", *path_args, "--set", "size=2"])
    assert spark.read.parquet(str(tmp_path / "review_queue")).count() == 12


def test_together_writes_one_output_folder_per_job(spark, odd, tmp_path):
    jobs = ["referral_details", "referrer_segments", "rewards_owed"]
    cli.main(["together", *jobs, "--input", odd, "--output", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == jobs
    for path in (
        tmp_path / "rewards_owed",
        tmp_path / "referral_details" / "referral_details",
    ):
        assert_matches_specification(spark.read.parquet(str(path)), path.name, odd)
    assert (
        "segment"
        in spark.read.parquet(str(tmp_path / "referrer_segments/referrers")).columns
    )


@pytest.mark.usefixtures("spark")
def test_job_reads_csv_folder(tmp_path):
    (tmp_path / "user_referrals.csv").write_text("referral_id\nr1\nr2\n")
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    cli.main(["run", "profile_catalog", "--format", "csv", *path_args])
    assert len(read_csv_records(tmp_path / "out" / "profiling_report")) == 11 + 6


def test_options_are_converted_to_job_parameter_types():
    jobs = all_jobs()
    assert cli.parse_options(jobs["club_volume_forecast"], ["cut=2025-06-01"]) == {
        "cut": date(2025, 6, 1)
    }
    assert cli.parse_options(jobs["match_unlinked_payments"], ["within=90"]) == {
        "within": timedelta(seconds=90)
    }


def test_parses_options_for_every_job_including_lists_and_stream_triggers():
    jobs = all_jobs()
    assert all(cli.parse_options(job, []) == {} for job in jobs.values())
    assert cli.parse_options(jobs["clock_tolerance_impact"], ["tolerances=5,300"]) == {
        "tolerances": [5, 300]
    }
    raw_options = ["threshold=3", "poll_every=1 minute", "files_per_batch=20"]
    assert cli.parse_options(jobs["stream_velocity_alerts"], raw_options) == {
        "threshold": 3,
        "pace": Pace(files_per_batch=20, poll_every="1 minute"),
    }


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "tiered_quota", "--set", "size=1"],
        ["run", "stream_latest_log", "--format", "csv"],
        ["together", "tiered_quota", "stream_latest_log"],
    ],
)
def test_invalid_arguments_exit_before_any_job_runs(arguments):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--input", "unused", "--output", "unused"])
