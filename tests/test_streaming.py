"""Check that streaming jobs reach the same final state regardless of batching and restarts."""

import time
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_matches_specification,
    assert_same_result,
    read_rows,
    run_sql,
)
from vouchlens import streaming
from vouchlens.schemas import TABLE_SCHEMAS
from vouchlens.sources.versioned import VersionedTable
from vouchlens.specs import expand_macros
from vouchlens.streaming.job import Pace

STREAMED_TABLES = {
    "stream_classify_referrals": ["user_referrals"],
    "stream_export_drops": ["export_lines"],
    "stream_hourly_payments": ["paid_transactions"],
    "stream_late_updates": ["referral_updates"],
    "stream_latest_log": ["user_referral_logs"],
    "stream_log_retry_sessions": ["user_referral_logs"],
    "stream_merge_updates": ["referral_updates"],
    "stream_overdue_grants": ["user_referrals", "user_referral_logs"],
    "stream_referral_payments": ["user_referrals", "paid_transactions"],
    "stream_velocity_alerts": ["user_referrals"],
}
EXPORT_LINES_SQL = (
    "SELECT drop_id, file_name, line_no FROM @query(validate_export_lines)"
)
# Each job's side output tables, mapped to the SQL for their expected rows.
SIDE_TABLES = {
    "stream_classify_referrals": {
        "alerts": "FROM @query(stream_classify_referrals) WHERE NOT is_business_logic_valid"
    },
    "stream_export_drops": {
        "accepted": f"{EXPORT_LINES_SQL} WHERE outcome = 'ok'",
        "quarantine": f"{EXPORT_LINES_SQL} WHERE outcome != 'ok'",
    },
    "stream_late_updates": {
        "late_updates": "SELECT DISTINCT * FROM referral_updates"
        " WHERE extracted_on - updated_at::DATE > 1"
    },
    "stream_merge_updates": {"referrals": "FROM @query(merge_referral_updates)"},
}


def split_into_batches(table, rows):
    """Split a table's rows into three batches that are out of event-time order."""
    if table == "export_lines":
        # Keep each file's lines together, and repeat a quarter of the files in every batch.
        def get_file_bucket(line):
            return zlib.crc32(f"{line['drop_id']}{line['file_name']}".encode()) % 4

        return [
            [line for line in rows if get_file_bucket(line) in (i, 3)] for i in range(3)
        ]
    if table == "user_referral_logs":
        # Limit the first batch to early events so that later batches must advance event time.
        early = [row for row in rows if str(row["created_at"]) < "2025-05"]
        remaining = early[1::2] + [
            row for row in rows if str(row["created_at"]) >= "2025-05"
        ]
        return [early[::2], remaining[::2], remaining[1::2]]
    return [rows[i::3] for i in range(3)]


def write_input_batch(folder, table, batch_id, rows):
    path = folder / f"{table}.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Files must appear atomically, so write under a name that Spark ignores and then rename.
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(arrow_table(TABLE_SCHEMAS[table], rows), staging_path)
    staging_path.rename(path)


def test_every_streaming_job_is_covered():
    assert sorted(STREAMED_TABLES) == streaming.__all__


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_unaffected_by_batching_restarts_and_crash(
    spark, odd, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    batches = {
        table: split_into_batches(table, read_rows(odd, table))
        for table in STREAMED_TABLES[name]
    }
    for table in TABLE_SCHEMAS.keys() - batches.keys():
        write_input_batch(input_dir, table, 0, read_rows(odd, table))

    def write_batch_and_run(batch_id):
        for table, table_batches in batches.items():
            write_input_batch(input_dir, table, batch_id, table_batches[batch_id])
        job = getattr(streaming, name)
        return job(
            spark, str(input_dir), str(tmp_path / "output"), Pace(files_per_batch=1)
        )

    original_write = VersionedTable._write

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("made-up crash")

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "_write", write_then_crash)
        write_batch_and_run(1)
    assert_matches_specification(write_batch_and_run(2), name, odd)
    assert not spark.streams.active
    for side_table, sql in SIDE_TABLES.get(name, {}).items():
        actual_df = VersionedTable.open(
            spark, str(tmp_path / "output" / side_table)
        ).read()
        expected = run_sql(expand_macros(sql), odd)
        assert_same_result(actual_df.select(*expected.column_names), expected)


def test_polling_job_ingests_files_until_stopped(spark, odd, tmp_path):
    batches = split_into_batches(
        "user_referral_logs", read_rows(odd, "user_referral_logs")
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_input_batch(input_dir, "user_referral_logs", 0, batches[0])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (output_dir / "checkpoint" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = Pace(poll_every="200 milliseconds")
        future = pool.submit(
            streaming.stream_latest_log, spark, str(input_dir), str(output_dir), trigger
        )
        try:
            wait_for_batch(0)
            write_input_batch(
                input_dir, "user_referral_logs", 1, batches[1] + batches[2]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_specification(future.result(), "stream_latest_log", odd)
