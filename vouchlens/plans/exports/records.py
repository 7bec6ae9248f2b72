"""Parse validated lines into typed records, mapping fields to columns by each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_columns
from vouchlens.functions.csv_text import NULL_MARKERS
from vouchlens.functions.parsing import (
    parse_date,
    parse_flag,
    parse_integer,
    parse_timestamp,
)
from vouchlens.plans.audit.entities import grant_time
from vouchlens.plans.exports.lines import is_accepted
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS

_PARSERS = {
    "string": F.col,
    "bigint": parse_integer,
    "boolean": parse_flag,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def parse_records(checked_lines: DataFrame, table: str) -> DataFrame:
    """Parse one table's accepted lines into ``drop_id``, ``line_no`` and its typed columns.

    Missing columns are null and extra columns are ignored. Values that fail to parse also become
    null, and ``unreadable`` counts these failures per row.
    """
    schema = TABLE_SCHEMAS[table]
    field_names = list(schema)
    parsed_columns = {
        name: _PARSERS[dtype](f"{name}_text") for name, dtype in schema.items()
    }
    derived_columns = {}
    if table == "user_referral_logs":
        # Older exports name the flag differently; newer ones include the grant timestamp.
        field_names += ["reward_granted", "reward_granted_at"]
        parsed_columns["is_reward_granted"] = _if_column_present(
            "is_reward_granted",
            parsed_columns["is_reward_granted"],
            parse_flag("reward_granted_text"),
        )
        derived_columns["reward_granted_at"] = _if_column_present(
            "reward_granted_at", parse_timestamp("reward_granted_at_text"), grant_time()
        )

    parse_failures = (
        (F.isnotnull(f"{name}_text") & F.isnull(name)).cast("int")
        for name, dtype in schema.items()
        if dtype != "string"
    )
    return (
        checked_lines.filter(is_accepted() & (F.col("file_name") == AUDIT_FILES[table]))
        .select(
            "drop_id", "line_no", "header", _extract_fields(field_names).alias("texts")
        )
        .withColumns(
            {
                f"{name}_text": F.get("texts", index)
                for index, name in enumerate(field_names)
            }
        )
        .withColumns(parsed_columns)
        .withColumns({**derived_columns, "unreadable": sum_columns(parse_failures)})
        .select("drop_id", "line_no", *schema, *derived_columns, "unreadable")
    )


def _extract_fields(field_names: list[str]) -> Column:
    """Return an array of raw values by header name, with null for missing columns or null markers.

    One expression per field would make the generated method too large for the JVM to compile.
    """
    raw_values = F.transform(
        F.lit(field_names),
        lambda name: F.get("fields", F.array_position("header", name).cast("int") - 1),
    )
    return F.transform(raw_values, lambda text: F.when(~text.isin(*NULL_MARKERS), text))


def _if_column_present(column_name: str, value: Column, fallback: Column) -> Column:
    return F.when(F.array_contains("header", column_name), value).otherwise(fallback)
