"""Generic DataFrame operations, parameterized by column name, with no referral-specific logic."""
