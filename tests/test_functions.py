"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import make_df
from vouchlens.functions import csv_text, parsing, text, times, zones


@pytest.fixture
def check(strained):
    """Assert that an expression over columns ``a`` and ``b`` returns the expected values."""

    def assert_cases(expression, cases, *dtypes):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        df = make_df(strained, inputs, **dict(zip("ab", dtypes or ["string"])))
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression).collect())))
            == cases
        )

    return assert_cases


def test_title_case_starts_a_word_after_any_non_letter(check):
    cases = {
        "12ab3cd": "12Ab3Cd",
        "o'neil-smith": "O'Neil-Smith",
        "élan ÉCOLE": "Élan École",
        "  two\tWORDS\n": "  Two\tWords\n",
        "中aB": "中ab",
        "aⅧb ⓐc": "AⅧB ⓐC",
        "Nan": "Nan",
        "": "",
        None: "",
    }
    check(text.title_case("a"), cases)


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    cases = {"\t a b\u3000\n": "a b", "\u200ba": "\u200ba", "  ": "", None: None}
    check(text.strip("a"), cases)


def test_key_normalization_converts_empty_strings_to_null(check):
    check(text.normalize_name("a"), {" MÍRA ": "míra", " ": None})
    check(text.normalize_phone("a"), {"AB ": "ab ", "": None})


def test_extract_number(check):
    cases = {
        "10 days": 10.0,
        "1e3": 1000.0,
        "\t1e3 ": 1000.0,
        "1e3 days": 1.0,
        "1e3d": 1.0,
        "1,000 pts": 1.0,
        "1_000": 1.0,
        "-5 days": -5.0,
        "x.5": 0.5,
        "1e999": None,
        "nan": None,
        "Infinity": None,
        "٣ days": None,
        None: None,
    }
    check(parsing.extract_number("a"), cases)


def test_parse_timestamp_returns_utc_in_any_session_timezone(check):
    cases = {
        "2024-01-02T03:04:05.25Z": datetime(2024, 1, 2, 3, 4, 5, 250_000),
        " 2024-01-02T03:04:05+07:00 ": datetime(2024, 1, 1, 20, 4, 5),
        "2024-01-02 03:04:05-00:30": datetime(2024, 1, 2, 3, 34, 5),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2024-01-02T24:00:00",
        "2024-01-02T03:04:05+18:01",
    ]
    invalid += [
        "2024-01-02Z",
        "2024-01-02\n",
        "2024-01-02T03:04",
        "junk+07:00",
        "",
        None,
    ]
    check(parsing.parse_timestamp("a"), cases | dict.fromkeys(invalid))


def test_parse_loose_timestamp_returns_utc(check):
    cases = {
        "2024-1-2 3:04": datetime(2024, 1, 2, 3, 4),
        "2024-01-02T03:04:05.123456789Z": datetime(2024, 1, 2, 3, 4, 5, 123_456),
        "2024-01-02 03:04:05 +0700": datetime(2024, 1, 1, 20, 4, 5),
        "2025-11-02 09:30:00 UTC": datetime(2025, 11, 2, 9, 30),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-01T00:00:00.000001Z": datetime(1, 1, 1, 0, 0, 0, 1),
        "2024-01-02": datetime(2024, 1, 2),
    }
    invalid = [
        "2024",
        "23:09.4",
        "10:00:00Z",
        "2025-02-30",
        "2024-01-02 03:04:05 Nowhere",
        None,
    ]
    check(parsing.parse_loose_timestamp("a"), cases | dict.fromkeys(invalid))


def test_parse_date_integer_and_flag(check):
    check(
        parsing.parse_date("a"), {"2024-02-29": date(2024, 2, 29), " 2024-02-29": None}
    )
    integers = {"-2.0": -2, "007": 7, "2.5": None, "+2": None, "9" * 19: None}
    check(parsing.parse_integer("a"), integers)
    flags = dict.fromkeys(["TRUE", "1", "Yes"], True)
    check(
        parsing.parse_flag("a"),
        flags | dict.fromkeys(["no", "0", "1.0", " yes", None], False),
    )


def test_to_local_uses_per_row_timezone(check):
    ts = datetime(2024, 5, 31, 17, 30)
    cases = {
        (ts, "Asia/Jakarta"): datetime(2024, 6, 1, 0, 30),
        (ts, "Asia/Makassar"): datetime(2024, 6, 1, 1, 30),
        (ts, "Australia/Adelaide"): datetime(2024, 6, 1, 3, 0),
        (datetime(2024, 1, 31, 17, 30), "Australia/Adelaide"): datetime(
            2024, 2, 1, 4, 0
        ),
        (ts, "ROC"): datetime(2024, 6, 1, 1, 30),
        (None, "Asia/Jakarta"): None,
    }
    unknown = {
        (ts, zone): ts
        for zone in ("Mars/Base", "UTC+7", "PST", "asia/jakarta", "", None)
    }
    check(zones.to_local("a", "b"), cases | unknown, "timestamp_ntz", "string")


def test_to_local_supports_all_known_timezones(spark):
    rows = [(datetime(2025, 1, 1), zone) for zone in zones.known_zones()]
    utc_df = make_df(spark, rows, at="timestamp_ntz", zone="string")
    local_df = utc_df.select(zones.to_local("at", "zone"))
    assert len(local_df.dropna().collect()) == len(rows) > 500


def test_calendar_arithmetic_ignores_session_dst(check):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    check(times.hour_start("a"), {dst_gap_ts: datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    check(
        times.month_or_unknown("a"),
        {dst_gap_ts: "2025-03", None: "unknown"},
        "timestamp_ntz",
    )
    cases = {
        (datetime(2025, 3, 9), datetime(2025, 3, 10)): 24,
        (dst_gap_ts, dst_gap_ts - timedelta(microseconds=1)): -1,
    }
    hours = times.periods_between("a", "b", timedelta(hours=1))
    check(hours, cases, "timestamp_ntz", "timestamp_ntz")


def test_membership_expires_at_start_of_expiry_date(check):
    expiry_date = date(2024, 5, 10)
    cases = {
        (expiry_date, datetime(2024, 5, 10)): True,
        (expiry_date, datetime(2024, 5, 10, 0, 0, 1)): False,
        (expiry_date, None): None,
        (None, None): True,
    }
    check(times.not_expired("a", "b"), cases, "date", "timestamp_ntz")


def test_split_fields_accepts_only_well_formed_lines(check):
    cases = {
        "a,,b ": ["a", "", "b "],
        '"a,b","say ""hi""","",': ["a,b", 'say "hi"', "", ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        "": [""],
    }
    # These lines are synthetic and intentionally malformed.
    malformed = ['a"b', '"a"b', ' "a"', '"open', '"a""']
    check(csv_text.split_fields("a"), cases | dict.fromkeys(malformed))
