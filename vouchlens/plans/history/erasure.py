"""Erase the names and phone numbers (PII) of deleted members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import is_under_path
from vouchlens.functions.text import empty_to_null, fold
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.plans.audit.entities import get_current_members
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder, pin

# Table name -> (row id, person id, name, phone) column names.
_PERSONAL_COLUMNS = {
    "user_logs": ("id", "user_id", "name", "phone_number"),
    "user_referrals": ("referral_id", "referee_id", "referee_name", "referee_phone"),
    "referral_updates": ("update_id", "referee_id", "referee_name", "referee_phone"),
}
_CONTACT_COLUMNS = ("_name", "_phone")


def erase_deleted_members(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy members, referrals and extracts with deleted members' names and phones set to null.

    A referee matches a deleted member by id, or by the name and phone in any of that member's
    snapshots. Row counts and verdicts are unchanged. The output can be reused as a source, but must
    not overwrite the input, which an interrupted run could destroy. Returns each written row id
    with its person, an ``erased`` flag and its row count in ``copies``.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_folder(spark, output, "erasure")
    paths = {table: f"{output_dir}/{table}.parquet" for table in _PERSONAL_COLUMNS}
    for table, path in paths.items():
        if any(
            is_under_path(spark, file, path) for file in tables[table].inputFiles()[:1]
        ):
            raise ValueError(f"Erasing would overwrite its own input {path}.")

    deleted_ids = pin(
        get_current_members(tables)
        .filter("is_deleted")
        .selectExpr("user_id AS _person")
    )
    snapshots = _with_match_keys(tables["user_logs"], "user_logs")
    deleted_snapshots = lookup_join(
        snapshots, deleted_ids, ["_person"], spread_by=["id"], how="left_semi"
    )
    deleted_contacts = pin(
        deleted_snapshots.select(*_CONTACT_COLUMNS).dropna().distinct()
    )
    receipts = []
    for table, path in paths.items():
        # Match members by id only, since members of one household may share a name and phone.
        contacts_to_match = (
            deleted_contacts.limit(0) if table == "user_logs" else deleted_contacts
        )
        redacted = pin(
            _apply_erasure(tables[table], table, deleted_ids, contacts_to_match)
        )
        written = replace_table(redacted.drop("erased"), path)
        if written.count() != tables[table].count():
            raise RuntimeError(f"{path} does not have as many rows as its input.")
        receipts.append(_build_erasure_receipt(table, written, redacted))
    return union_by_name(receipts)


def _with_match_keys(df: DataFrame, table: str) -> DataFrame:
    _, person_id_column, *contact_columns = _PERSONAL_COLUMNS[table]
    normalized = {
        key: empty_to_null(fold(column))
        for key, column in zip(_CONTACT_COLUMNS, contact_columns)
    }
    return df.withColumns({"_person": F.col(person_id_column), **normalized})


def _apply_erasure(
    df: DataFrame, table: str, deleted_ids: DataFrame, deleted_contacts: DataFrame
) -> DataFrame:
    """Null out the name and phone on rows matching a deleted member, and add an ``erased`` flag."""
    row_id_column, _, *contact_columns = _PERSONAL_COLUMNS[table]
    joined = keyed = _with_match_keys(df, table)
    for flag_column, lookup in (
        ("_by_id", deleted_ids),
        ("_by_contact", deleted_contacts),
    ):
        hot_keys = find_hot_keys_for_join(keyed, lookup, lookup.columns)
        flagged_lookup = lookup.withColumn(flag_column, F.lit(True))
        joined = lookup_join(
            joined,
            flagged_lookup,
            lookup.columns,
            spread_by=[row_id_column],
            hot=hot_keys,
        )
    is_erased = F.coalesce("_by_id", "_by_contact", F.lit(False))
    redacted = joined.withColumns(
        {column: F.when(~is_erased, F.col(column)) for column in contact_columns}
    )
    return redacted.select(*df.columns, is_erased.alias("erased"))


def _build_erasure_receipt(
    table: str, written: DataFrame, redacted: DataFrame
) -> DataFrame:
    columns = _PERSONAL_COLUMNS[table]
    erased_ids = (
        redacted.filter("erased")
        .select(F.col(columns[0]).alias("row_id"), "erased")
        .distinct()
    )
    row_counts = written.groupBy(*columns).count()
    receipt = row_counts.toDF("row_id", "person_id", "name", "phone", "copies")
    return receipt.join(erased_ids, "row_id", "left").selectExpr(
        f"'{table}' AS table_name",
        "string(row_id) AS row_id",
        "person_id",
        "name",
        "phone",
        "erased IS NOT NULL AS erased",
        "copies",
    )
