"""Timestamp parsing and validation of club time zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.parsing import parse_timestamp
from vouchlens.functions.text import empty_to_null, strip
from vouchlens.functions.times import date_of
from vouchlens.functions.zones import coalesce_zones, is_known_zone, to_local
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import pin


def parse_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each lead snapshot's creation time to UTC and mark it parsed, missing or unreadable."""
    leads = open_tables(spark, source)["lead_logs"]
    parse_status = (
        F.when(F.isnotnull("created_at_utc"), "parsed")
        .when(F.isnull(empty_to_null(F.trim("created_at"))), "missing")
        .otherwise("unreadable")
    )
    parsed = leads.withColumn("created_at_utc", parse_timestamp("created_at"))
    return parsed.select("id", "created_at_utc", parse_status.alias("outcome"))


def timezone_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List all time zones recorded for each club alongside its most frequent valid one.

    Rows with a missing or invalid zone get wrong local times; ``usual_zone`` is the suggested fix.
    """
    counts = _count_club_timezones(open_tables(spark, source))
    joined = lookup_join(
        counts, _most_frequent_timezones(counts), ["club"], spread_by=["zone"]
    )
    return joined.select(*counts.columns, "usual_zone")


def repaired_payment_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments with a wrong local time, corrected to the club's most frequent time zone.

    Only missing or invalid zones are repaired. ``changes_day`` flags payments that the correction
    moves to a different business day.
    """
    tables = open_tables(spark, source)
    unknown_zone_df = (
        tables["paid_transactions"]
        .filter(~is_true(is_known_zone("timezone_transaction")))
        .select(
            "transaction_id",
            strip("transaction_location").alias("club"),
            F.col("timezone_transaction").alias("recorded_zone"),
            "transaction_at",
        )
        .distinct()
    )
    club_zones = _most_frequent_timezones(_count_club_timezones(tables))
    return (
        lookup_join(
            unknown_zone_df,
            club_zones,
            ["club"],
            spread_by=["transaction_id"],
            how="inner",
        )
        .withColumn("reported_zone", coalesce_zones("recorded_zone"))
        .select(
            "transaction_id",
            "club",
            "recorded_zone",
            "usual_zone",
            to_local("transaction_at", "reported_zone").alias("reported_at"),
            to_local("transaction_at", "usual_zone").alias("repaired_at"),
        )
        .filter("reported_at != repaired_at")
        .withColumn("changes_day", date_of("reported_at") != date_of("repaired_at"))
    )


def _count_club_timezones(tables: Tables) -> DataFrame:
    """Count rows by source table, club and time zone, and materialize the result."""
    zone_dfs = [
        _select_club_timezones(
            tables["user_logs"], "user_logs", "homeclub", "timezone_homeclub"
        ),
        _select_club_timezones(
            tables["lead_logs"], "lead_logs", "preferred_location", "timezone_location"
        ),
        _select_club_timezones(
            tables.payments,
            "paid_transactions",
            "transaction_location",
            "timezone_transaction",
        ),
    ]
    counts = union_by_name(zone_dfs).groupBy("source_table", "club", "zone").count()
    zone_state = F.when(F.isnull("zone"), "missing").when(
        is_known_zone("zone"), "valid"
    )
    renamed = counts.withColumnRenamed("count", "num_rows")
    return pin(renamed.withColumn("zone_state", zone_state.otherwise("invalid")))


def _most_frequent_timezones(zone_counts: DataFrame) -> DataFrame:
    """Return each club's most frequent valid time zone, breaking ties lexicographically."""
    return (
        zone_counts.filter("zone_state = 'valid'")
        .groupBy("club", "zone")
        .agg(F.sum("num_rows").alias("num_rows"))
        .groupBy("club")
        .agg(F.min_by("zone", F.struct(-F.col("num_rows"), "zone")).alias("usual_zone"))
    )


def _select_club_timezones(
    df: DataFrame, table_name: str, club_col: str, zone_col: str
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("source_table"),
        strip(club_col).alias("club"),
        F.col(zone_col).alias("zone"),
    )
