"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from tests.support import get_physical_plan
from vouchlens.plans import audit, rule_studies
from vouchlens.plans.audit.lookups import materialize_joins
from vouchlens.plans.audit.verdicts import fully_valid_referrals
from vouchlens.plans.exports.lines import check_lines
from vouchlens.plans.exports.records import parse_records
from vouchlens.plans.history.publish import filter_referrals_by_month
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources.tables import open_tables
from vouchlens.workspace import pin

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def find_table_scan(plan, table_name):
    return next(line for line in plan.splitlines() if f"/{table_name}.parquet" in line)


def test_classification_prunes_name_phone_and_lead_columns(verbose, sample):
    plan = get_physical_plan(audit.classify_referrals(verbose, sample))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert (
        "name" not in read_schemas
        and "phone" not in read_schemas
        and "lead" not in read_schemas
    )
    assert "source_transaction_id" not in read_schemas


def test_enrichment_scans_each_table_once_without_forced_broadcasts(verbose, odd):
    plan = get_physical_plan(audit.enrich_referrals(verbose, odd))
    assert plan.count("FileScan") == 7
    assert "Broadcast" not in plan and "Window" not in plan
    assert re.search(r"hashpartitioning\(referrer_id#\d+, _salt", plan)


def test_reward_log_join_does_not_reshuffle_referrals(verbose, sample):
    plan = get_physical_plan(audit.enrich_referrals(verbose, sample))
    assert len(re.findall(r"hashpartitioning\(referral_id#", plan)) == 1


def test_two_lookups_on_same_hot_key_shuffle_referrals_once(verbose, odd):
    plan = get_physical_plan(audit.resolve_referees(verbose, odd))
    assert len(re.findall(r"hashpartitioning\(referee_id#\d+, _salt", plan)) == 3


def test_fully_valid_referral_filters_are_pushed_down(verbose, sample):
    plan = get_physical_plan(fully_valid_referrals(open_tables(verbose, sample)))
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", find_table_scan(plan, "user_referrals")
    )[1]
    assert (
        "IsNotNull(referral_reward_id)" in pushed_filters
        and "IsNotNull(transaction_id)" in pushed_filters
    )


@pytest.mark.parametrize("months", [["2025-12"], ["2025-12", "unknown"]])
def test_month_filter_is_pushed_down(verbose, sample, months):
    plan = get_physical_plan(
        filter_referrals_by_month(open_tables(verbose, sample), months)
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "GreaterThanOrEqual(referral_at,2025-12-01" in pushed_filters
    assert "LessThan(referral_at,2026-01-01" in pushed_filters
    assert ("IsNull(referral_at)" in pushed_filters) == ("unknown" in months)


def test_classification_reuses_materialized_join_until_a_table_changes(verbose, odd):
    tables = materialize_joins(open_tables(verbose, odd))
    plan = get_physical_plan(audit.classify_referrals(verbose, tables))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "phone" not in plan
    )
    updated_tables = tables.replacing(user_logs=tables["user_logs"].filter("id > 5"))
    assert "/user_logs.parquet" in get_physical_plan(
        audit.classify_referrals(verbose, updated_tables)
    )


def test_largest_codegen_stages_stay_within_jit_limit(spark, sample, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    checked_lines_df = pin(check_lines(open_tables(session, sample)["export_lines"]))
    for table in AUDIT_FILES:
        parse_records(checked_lines_df, table).explain("codegen")
    for job in (audit.classify_referrals, rule_studies.local_calendar_impact):
        job(session, sample).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
