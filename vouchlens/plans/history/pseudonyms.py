"""Pseudonymize the audit tables so they can be reviewed externally without exposing identities."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import is_under_path
from vouchlens.functions.text import fold
from vouchlens.operators.frames import union_by_name
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

DEMO_SECRET = "demo"
_TOKEN_DIGITS = 32

# Table name -> (row id column, PII columns by role).
_PERSONAL_COLUMNS = {
    "user_referrals": (
        "referral_id",
        {
            "person_id": "referee_id",
            "referrer_id": "referrer_id",
            "name": "referee_name",
            "phone": "referee_phone",
        },
    ),
    "user_logs": (
        "id",
        {"person_id": "user_id", "name": "name", "phone": "phone_number"},
    ),
    "lead_logs": ("id", {"person_id": "lead_id"}),
}
# Role -> (token namespace, normalization applied before hashing).
_KINDS = {
    "person_id": ("id", F.col),
    "referrer_id": ("id", F.col),
    "name": ("name", fold),
    "phone": ("phone", F.lower),
}


def pseudonymize_audit_inputs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Copy the seven tables with person ids, names and phones replaced by keyed hash tokens.

    Values that are equal after normalization get the same token in every table, preserving joins
    and verdicts. Null and empty values are unchanged. Anyone who knows the ``secret`` can run a
    dictionary attack on the tokens, so use a long random secret for any copy shared externally.

    Row counts are preserved and each output table is fully overwritten. The output can be reused
    as a source, but must not overwrite the input. Returns each written row id with its tokens and
    its row count in ``copies``.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_folder(spark, output, "pseudonyms")
    paths = {table: f"{output_dir}/{table}.parquet" for table in AUDIT_FILES}
    for table, path in paths.items():
        if any(
            is_under_path(spark, file, path) for file in tables[table].inputFiles()[:1]
        ):
            raise ValueError(f"Pseudonymizing would overwrite its own input {path}.")
    if secret == DEMO_SECRET:
        logger.warning("The default secret is public, so these tokens protect nobody.")

    receipts = []
    for table, path in paths.items():
        row_id_column, pii_columns = _PERSONAL_COLUMNS.get(table, (None, {}))
        tokens = {
            column: _pseudonymize_column(secret, role, column)
            for role, column in pii_columns.items()
        }
        written = replace_table(tables[table].withColumns(tokens), path)
        if written.count() != tables[table].count():
            raise RuntimeError(f"{path} does not have as many rows as its input.")
        if pii_columns:
            token_exprs = [
                f"{column} AS {role}" for role, column in pii_columns.items()
            ]
            key_exprs = (
                f"'{table}' AS table_name",
                f"string({row_id_column}) AS row_id",
            )
            receipts.append(written.selectExpr(*key_exprs, *token_exprs))
    return (
        union_by_name(receipts)
        .groupBy("table_name", "row_id", *_KINDS)
        .agg(F.expr("count(*) copies"))
    )


def _pseudonymize_column(secret: str, role: str, column: str) -> Column:
    namespace, normalize = _KINDS[role]
    normalized = normalize(column)
    digest = F.sha2(F.concat(F.lit(f"{secret}|{namespace}|"), normalized), 256)
    return F.when(normalized == "", "").otherwise(F.left(digest, F.lit(_TOKEN_DIGITS)))
