"""Schemas of the referral program's tables. All ``timestamp_ntz`` values are in UTC."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

REFERRAL_SCHEMA: Schema = {
    "referral_id": "string",
    "referral_at": "timestamp_ntz",
    "referee_id": "string",
    "referee_name": "string",
    "referee_phone": "string",
    "referral_reward_id": "bigint",
    "referral_source": "string",
    "referrer_id": "string",
    "transaction_id": "string",
    "updated_at": "timestamp_ntz",
    "user_referral_status_id": "bigint",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "user_referrals": REFERRAL_SCHEMA,
    "user_referral_statuses": {
        "id": "bigint",
        "description": "string",
        "created_at": "string",
    },
    "referral_rewards": {
        "id": "bigint",
        "reward_value": "string",
        "created_at": "string",
        "reward_type": "bigint",
    },
    "user_referral_logs": {
        "id": "bigint",
        "user_referral_id": "string",
        "source_transaction_id": "string",
        "created_at": "timestamp_ntz",
        "is_reward_granted": "boolean",
    },
    "paid_transactions": {
        "transaction_id": "string",
        "transaction_status": "string",
        "transaction_at": "timestamp_ntz",
        "transaction_location": "string",
        "timezone_transaction": "string",
        "transaction_type": "string",
    },
    "user_logs": {
        "id": "bigint",
        "user_id": "string",
        "name": "string",
        "phone_number": "string",
        "homeclub": "string",
        "timezone_homeclub": "string",
        "membership_expired_date": "date",
        "is_deleted": "boolean",
    },
    "lead_logs": {
        "id": "bigint",
        "lead_id": "string",
        "source_category": "string",
        "created_at": "string",
        "preferred_location": "string",
        "timezone_location": "string",
        "current_status": "string",
    },
    "referral_updates": {
        "update_id": "bigint",
        "extracted_on": "date",
        **REFERRAL_SCHEMA,
    },
    "export_lines": {
        "drop_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "referral_reviews": {
        "review_id": "bigint",
        "referral_id": "string",
        "reviewed_at": "timestamp_ntz",
        "is_fraud": "boolean",
    },
}

# The audit's seven input tables, mapped to their CSV file names.
AUDIT_FILES: Mapping[str, str] = {
    "user_referrals": "user_referrals.csv",
    "user_referral_statuses": "user_referral_statuses.csv",
    "referral_rewards": "referral_rewards.csv",
    "user_referral_logs": "user_referral_logs.csv",
    "paid_transactions": "paid_transactions.csv",
    "user_logs": "user_logs.csv",
    "lead_logs": "lead_log.csv",
}

# The primary key of each audit table. Rows with the same key must be exact duplicates.
RECORD_KEYS: Mapping[str, str] = {
    **dict.fromkeys(AUDIT_FILES, "id"),
    "user_referrals": "referral_id",
    "paid_transactions": "transaction_id",
}


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def text_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoded to avoid escaping and variable substitution."""
    return f"string(X'{text.encode().hex()}')"
