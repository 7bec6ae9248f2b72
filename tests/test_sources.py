"""Tests for CSV files, drop folders, versioned tables and checkpoint storage."""

import random
import zlib
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_same_result,
    counting_shuffle,
    make_df,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from vouchlens import workspace
from vouchlens.functions.csv_text import NULL_MARKERS
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources import csv_files, text_files, versioned
from vouchlens.sources.csv_folder import (
    read_csv_folder,
    read_csv_table,
    write_csv_table,
)
from vouchlens.sources.drop_folders import read_drop_folders
from vouchlens.sources.tables import open_tables
from vouchlens.sources.versioned import VersionedTable

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.mark.parametrize("table", AUDIT_FILES)
def test_csv_round_trip_preserves_data(strained, odd, tmp_path, table):
    folder = str(tmp_path / "odd [folder]")
    write_csv_table(open_tables(strained, odd)[table], folder, table)
    assert_same_result(
        read_csv_table(strained, folder, table), run_sql(f"FROM {table}", odd)
    )


@pytest.mark.parametrize("first_id", [0, 5, 8])
def test_compressed_csv_round_trip_handles_empty_partitions(spark, tmp_path, first_id):
    df = (
        spark.range(8, numPartitions=4)
        .filter(f"id >= {first_id}")
        .selectExpr("id", "'a,b' name")
    )
    write_csv_table(df, str(tmp_path), "user_logs", compression="gzip")
    actual_df = read_csv_table(spark, str(tmp_path), "user_logs").select("id", "name")
    assert collect_sorted_rows(actual_df) == [
        (row_id, "a,b") for row_id in range(first_id, 8)
    ]


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    # Synthetic data: a BOM, CRLF line endings, reordered, missing and extra columns, and bad values.
    lines = [
        "\ufeffuser_id,note,id,is_deleted,membership_expired_date,name",
        'u1,x,2.0,Yes,2025-01-31," Tovel, ""Mira"" "',
        'null,x,#REF!,,2025-02-30,""',
    ]
    (tmp_path / "user_logs.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(read_csv_table(spark, str(tmp_path), "user_logs")) == [
        (None, None, "", None, None, None, None, None),
        (2, "u1", ' Tovel, "Mira" ', None, None, None, date(2025, 1, 31), True),
    ]


@pytest.fixture
def splitting(spark):
    """Return a session that splits a file of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("value", ["one line", "two\nlines"])
def test_large_file_is_split_among_many_small_files(splitting, tmp_path, value):
    (tmp_path / "big.csv").write_text("id,text\n" + f'1,"{value}"\n' * 500)
    for i in range(10):
        (tmp_path / f"small{i}.csv").write_text("id,text\n")
    df = csv_files.read_csv(splitting, str(tmp_path))
    assert collect_sorted_rows(df) == [("1", value)] * 500
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_spanning_input_splits_are_read_intact(splitting, tmp_path, line_end):
    # Synthetic data: fields with quotes, commas and line breaks, plus stray quotes and blank lines.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('"",\n\n\r a#é\0', k=rng.randint(0, 9)))
        for _ in range(1200)
    ]
    records = [(f'{n:04}"', texts[n], None, texts[-n]) for n in range(600)]
    records.append(("9999", "a very long note\n" * 200, None, ""))

    def quote(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    lines = [",".join([size, *map(quote, fields)]) for size, *fields in records]
    content = line_end.join(["\ufeffsize,one,missing,other", "", *lines])
    (tmp_path / "big.csv").write_bytes(content.encode())
    assert (
        collect_sorted_rows(csv_files.read_csv(splitting, str(tmp_path / "big.csv")))
        == records
    )


@pytest.mark.parametrize("note", ["plain", "two\r\n\nlines"])
@pytest.mark.parametrize(("first_end", "second_end"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_concatenated_exports_parse_identically_at_any_split_size(
    spark, splitting, tmp_path, note, first_end, second_end
):
    lines = [
        f'1,"{note}"',
        "2,a",
        "",
        " ",
        "\t",
        "3,null",
        '4,"null"',
        "5",
        "6,b,extra",
    ] * 40
    parts = [f"id,text{first_end}", *(line + second_end for line in lines)]
    parts += [f"\ufeffid,text{second_end}", *(line + first_end for line in lines)]
    (tmp_path / "both.csv").write_bytes("".join(parts).encode())
    expected = [
        ("1", note),
        ("2", "a"),
        ("3", None),
        ("4", "null"),
        ("5", None),
        ("6", "b"),
    ]
    for session in (spark, splitting):
        df = csv_files.read_csv(session, str(tmp_path / "both.csv"), "null")
        assert collect_sorted_rows(df) == [row for row in expected for _ in range(80)]


@pytest.mark.parametrize("later", ["3,plain\n", '3,"quoted"\n', "3,plain\n" * 300])
def test_unclosed_quote_raises_with_file_and_line_number(splitting, tmp_path, later):
    # Deliberately corrupted: the third line is truncated inside a quoted field.
    (tmp_path / "cut.csv").write_text(f'id,text\n1,whole\n2,"cut\n{later}')
    with pytest.raises(ValueError, match="quote in line 3 of .*cut.csv does not close"):
        csv_files.read_csv(splitting, str(tmp_path), max_record_bytes=2000)


@pytest.mark.parametrize("note", ["plain, " * 300, "plain,\n" * 300])
def test_size_limit_applies_to_single_line_and_multiline_records(
    splitting, tmp_path, note
):
    (tmp_path / "long.csv").write_bytes(
        f'id,text\r\n1,short\r\n2,"{note}"\r\n'.encode()
    )
    df = csv_files.read_csv(splitting, str(tmp_path), max_record_bytes=2104)
    assert collect_sorted_rows(df) == [("1", "short"), ("2", note)]
    expected_error = (
        "line 3 of .*long.csv has 2104 bytes, and max_record_bytes allows 2103"
    )
    with pytest.raises(ValueError, match=expected_error):
        csv_files.read_csv(splitting, str(tmp_path), max_record_bytes=2103)


def test_record_size_is_unlimited_by_default(spark, tmp_path):
    note = ('a ""pasted"" note, ' + "x" * 70_000 + "\n") * 1000
    (tmp_path / "long.csv").write_text(f'id,text,last\n1,"{note}",end\n2,short,end\n')
    df = csv_files.read_csv(spark, str(tmp_path)).selectExpr(
        "id", "crc32(text)", "last"
    )
    texts = {"1": note.replace('""', '"'), "2": "short"}
    assert len(note) > 64 << 20
    assert collect_sorted_rows(df) == [
        (key, zlib.crc32(text.encode()), "end") for key, text in texts.items()
    ]


def test_multiline_record_lines_are_shuffled_once(strained, tmp_path):
    records = [
        (f"{n:04}", "\n".join(f"line {line}" for line in range(10)))
        for n in range(2000)
    ]
    lines = "".join(f'{key},"{note}"\n' for key, note in records)
    (tmp_path / "notes.csv").write_text(f"id,text\n{lines}")
    with counting_shuffle(strained) as shuffle_metrics:
        assert (
            collect_sorted_rows(csv_files.read_csv(strained, str(tmp_path))) == records
        )
    assert 0 < shuffle_metrics["rows"] < 1.1 * lines.count("\n")


def test_records_and_line_numbers_are_independent_of_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "_BLOCK_LINES", 5)
    monkeypatch.setattr(text_files, "_BLOCK_BYTES", 16)
    # Synthetic data: notes with quotes, commas and line breaks.
    rng = random.Random(1)
    notes = [
        "".join(rng.choices('",\n\n\rab', k=rng.randint(0, 40))) for _ in range(300)
    ]
    records = [(f"{n:03}", note) for n, note in enumerate(notes)]
    escaped = ((key, note.replace('"', '""')) for key, note in records)
    content = "id,text\n" + "".join(f'{key},"{note}"\r\n' for key, note in escaped)
    (tmp_path / "notes.csv").write_bytes(content.encode())
    assert collect_sorted_rows(csv_files.read_csv(spark, str(tmp_path))) == records
    # Deliberately corrupted: a closing quote in the middle of a field.
    (tmp_path / "notes.csv").write_bytes(f'{content}300,"two\nlines"junk\n'.encode())
    line_number = content.count("\n") + 1
    with pytest.raises(
        ValueError, match=f"quote in line {line_number} of .*notes.csv does not close"
    ):
        csv_files.read_csv(spark, str(tmp_path))


def test_reads_multiline_header(spark, tmp_path):
    for name in "ab":
        content = f'\ufeff"wrapped\r\nname",inches",last\r\n{name},5",end\r\n'
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    df = csv_files.read_csv(spark, str(tmp_path))
    assert df.columns == ["wrapped\r\nname", 'inches"', "last"]
    assert collect_sorted_rows(df) == [("a", '5"', "end"), ("b", '5"', "end")]


def test_large_part_files_skip_separate_header_validation_pass(
    splitting, tmp_path, monkeypatch
):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text("x,y\n" + f"{name},1\n" * 400)
    monkeypatch.delattr(csv_files.CsvTable, "_check_headers")
    assert csv_files.read_csv(splitting, str(tmp_path)).count() == 1200


def test_extra_null_markers_and_undeclared_columns_are_opt_in(spark, tmp_path):
    lines = ["id,description,Extra", '1,"NA",NULL', "2,Nan, NA", '3,"",N/A']
    (tmp_path / "user_referral_statuses.csv").write_text("\n".join(lines))

    def read_statuses(**options):
        tables = read_csv_folder(spark, str(tmp_path), **options)
        return collect_sorted_rows(tables["user_referral_statuses"].drop("created_at"))

    assert read_statuses() == [(1, "NA"), (2, "Nan"), (3, "")]
    lenient_rows = read_statuses(missing=NULL_MARKERS, undeclared=True)
    assert lenient_rows == [(1, None, None), (2, "Nan", " NA"), (3, None, None)]


def test_header_mismatch_raises_for_large_multiline_part_files(splitting, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n" + '1,"two\nlines"\n' * 100)
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="another header"):
        csv_files.read_csv(splitting, str(tmp_path))


def test_header_mismatch_raises_for_small_part_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="header"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_missing_lookup_files_warn_and_missing_referrals_fail(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="user_referrals.csv"):
        read_csv_folder(spark, str(tmp_path)).referrals.count()
    with pytest.raises(FileNotFoundError, match="no input folder"):
        read_csv_folder(spark, str(tmp_path / "mistyped"))
    (tmp_path / "user_referrals.csv").write_text(
        "referral_at,referral_id\n2024-05-01T05:17:31Z,r"
    )
    tables = read_csv_folder(spark, str(tmp_path))
    assert tables.referrals.first()["referral_at"] == datetime(2024, 5, 1, 5, 17, 31)
    assert sum(tables[name].count() for name in AUDIT_FILES) == 1
    assert len(caplog.messages) == 6 and "lead_log.csv is missing" in caplog.text


def test_drop_folders_are_read_as_export_lines(spark, sample, tmp_path):
    for line in sorted(
        read_rows(sample, "export_lines"), key=lambda line: line["line_no"]
    ):
        path = tmp_path / str(line["drop_id"]) / line["file_name"]
        path.parent.mkdir(exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    expected_sql = (
        "SELECT * REPLACE (ltrim(line_text, chr(65279)) AS line_text) FROM export_lines"
    )
    lines_df = read_drop_folders(session, str(tmp_path))["export_lines"]
    assert_same_result(lines_df, run_sql(expected_sql, sample))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert versioned_table.read().count() == 0
    versioned_table.append(make_df(spark, [("a", 1), ("b", 1), (None, 1)], **SCHEMA))
    return versioned_table


def test_upsert_replace_and_time_travel(spark, table):
    table.upsert(make_df(spark, [(None, 2), ("c", 2)], **SCHEMA))
    deleted_keys_df = make_df(spark, [("a",), ("b",)], key="string")
    table.replace(deleted_keys_df, make_df(spark, [("a", 3), ("a", 4)], **SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 3),
        ("a", 4),
        ("c", 2),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [
        (None, 2),
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_writes_are_atomic_and_idempotent(spark, table, tmp_path):
    original_rows = collect_sorted_rows(table.read())
    table.upsert(make_df(spark, [("a", 7)], **SCHEMA), version=1)
    (tmp_path / "change-1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == original_rows
    for value in (8, 9):
        table.upsert(make_df(spark, [("b", value)], **SCHEMA), version=1)
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 1), ("b", 8)]


def test_compaction_preserves_rows_and_reduces_files_read(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "_CHANGES_PER_SNAPSHOT", 2)
    for value in (2, 3, 4):
        table.upsert(make_df(spark, [("a", value)], **SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 4), ("b", 1)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot-2",
        "change-3",
    }
    assert ("a", 2) in collect_sorted_rows(table.read(before=2))


def test_versions_after_snapshot_are_found_regardless_of_digit_count(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (7, 189, 190, 200, 1000):
        log.append(make_df(spark, [("a", version)], **SCHEMA), version)
        if version == 189:
            log.compact()
    assert [value for _, value in collect_sorted_rows(log.read())] == [
        7,
        189,
        190,
        200,
        1000,
    ]
    assert log.latest_version() == 1000 and log.read(before=200).count() == 3


def test_table_without_keys_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_CHANGES_PER_SNAPSHOT", 2)
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    for _ in range(3):
        log.append(make_df(spark, [("a", 1)], **SCHEMA))
    assert collect_sorted_rows(log.read()) == [("a", 1)] * 3
    assert {Path(file).parent.name for file in log.read().inputFiles()} == {
        "snapshot-2"
    }


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    bucketed_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], bucketed=True
    )
    bucketed_table.append(make_df(spark, [(str(i), i) for i in range(2000)], **SCHEMA))
    bucketed_table.upsert(make_df(spark, [("7", -7), ("8", -8)], **SCHEMA))
    keys_df = make_df(spark, [("7",), ("9",), ("9",)], key="string")
    reopened = VersionedTable.open(spark, str(tmp_path))
    for _ in range(2):
        matched_df = reopened.look_up(keys_df)
        assert (
            collect_sorted_rows(matched_df) == [("7", -7), ("9", 9)]
            and reopened.read().count() == 2000
        )
        assert spark.read.parquet(*matched_df.inputFiles()).count() < 100
        reopened.compact()


def test_rolling_checkpoint_uses_shared_folder_and_deletes_previous_files(spark):
    checkpoint = workspace.RollingCheckpoint()
    first_df = checkpoint.pin(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert first_file.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
    second_df, count = checkpoint.pin_and_count(first_df.filter("id > 0"))
    assert (collect_sorted_rows(second_df), count) == ([(1,), (2,)], 2)
    assert not first_file.exists()


def test_temporary_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = workspace.pin(spark.range(3))
    outer_checkpoint = workspace.RollingCheckpoint()
    with workspace.temporary_pins():
        inner_df = workspace.RollingCheckpoint().pin(workspace.pin(outer_df))
        inner_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        result_df = outer_checkpoint.pin(inner_df)
    assert not inner_file.exists() and outer_df.count() == result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
