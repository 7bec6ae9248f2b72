"""The report schema: column order, types, descriptions and fill values for nulls."""

from typing import NamedTuple


class ReportColumn(NamedTuple):
    name: str
    dtype: str
    description: str
    fill: str | int | None = None


REPORT_COLUMNS = (
    ReportColumn(
        "referral_details_id", "bigint", "Place among all referrals, oldest first."
    ),
    ReportColumn(
        "referral_id", "string", "The id under which the program stores the referral."
    ),
    ReportColumn("referral_source", "string", "How the referral was entered."),
    ReportColumn(
        "referral_source_category",
        "string",
        "Whether it came in online or offline.",
        "Unknown",
    ),
    ReportColumn(
        "referral_at", "timestamp_ntz", "When it was made, on the referrer's clock."
    ),
    ReportColumn("referrer_id", "string", "The member who made the referral."),
    ReportColumn("referrer_name", "string", "That member's current name.", ""),
    ReportColumn("referrer_phone_number", "string", "That member's current phone.", ""),
    ReportColumn("referrer_homeclub", "string", "The club that member belongs to.", ""),
    ReportColumn("referee_id", "string", "The member or lead who was brought in."),
    ReportColumn("referee_name", "string", "The name entered for that person.", ""),
    ReportColumn("referee_phone", "string", "The phone entered for that person.", ""),
    ReportColumn(
        "referral_status",
        "string",
        "Menunggu (pending), Berhasil (successful) or Tidak Berhasil (failed).",
        "Unknown",
    ),
    ReportColumn(
        "num_reward_days", "int", "Whole days of free membership promised.", 0
    ),
    ReportColumn("transaction_id", "string", "The payment that the referral claims."),
    ReportColumn(
        "transaction_status", "string", "Whether that payment went through.", ""
    ),
    ReportColumn(
        "transaction_at", "timestamp_ntz", "When it was taken, on that club's clock."
    ),
    ReportColumn(
        "transaction_location", "string", "The club that took the payment.", ""
    ),
    ReportColumn(
        "transaction_type", "string", "What was bought; only NEW earns a reward.", ""
    ),
    ReportColumn(
        "updated_at", "timestamp_ntz", "The referral's last change, in Jakarta time."
    ),
    ReportColumn(
        "reward_granted_at",
        "timestamp_ntz",
        "When the reward was handed out, in Jakarta time.",
    ),
    ReportColumn(
        "is_business_logic_valid", "boolean", "Whether the fraud rules clear it."
    ),
    ReportColumn(
        "business_logic_reason", "string", "The first fraud rule that it meets."
    ),
    ReportColumn(
        "reward_value", "double", "The amount read from the reward's text.", 0
    ),
)

REPORT_SCHEMA = {column.name: column.dtype for column in REPORT_COLUMNS}
FILL_VALUES = {
    column.name: column.fill for column in REPORT_COLUMNS if column.fill is not None
}
