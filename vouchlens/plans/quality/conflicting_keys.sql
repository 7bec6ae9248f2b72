WITH names("table", key_column) AS (
    VALUES ('user_referrals', 'referral_id'), ('paid_transactions', 'transaction_id'),
           ('user_referral_statuses', 'id'), ('referral_rewards', 'id'),
           ('user_referral_logs', 'id'), ('user_logs', 'id'), ('lead_logs', 'id')
), per_key("table", has_key, copies, variants) AS (
    SELECT 'user_referrals', referral_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM user_referrals t GROUP BY referral_id
    UNION ALL SELECT 'paid_transactions', transaction_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM paid_transactions t GROUP BY transaction_id
    UNION ALL SELECT 'user_referral_statuses', id IS NOT NULL, count(*), count(DISTINCT t)
    FROM user_referral_statuses t GROUP BY id
    UNION ALL SELECT 'referral_rewards', id IS NOT NULL, count(*), count(DISTINCT t)
    FROM referral_rewards t GROUP BY id
    UNION ALL SELECT 'user_referral_logs', id IS NOT NULL, count(*), count(DISTINCT t)
    FROM user_referral_logs t GROUP BY id
    UNION ALL SELECT 'user_logs', id IS NOT NULL, count(*), count(DISTINCT t)
    FROM user_logs t GROUP BY id
    UNION ALL SELECT 'lead_logs', id IS NOT NULL, count(*), count(DISTINCT t)
    FROM lead_logs t GROUP BY id
)
SELECT "table", key_column, coalesce(sum(copies), 0)::BIGINT AS num_rows,
       coalesce(sum(copies) FILTER (NOT has_key), 0)::BIGINT AS rows_without_key,
       count(*) FILTER (has_key AND copies > 1) AS repeated_keys,
       count(*) FILTER (has_key AND variants > 1) AS conflicting_keys,
       rows_without_key + conflicting_keys = 0 AS is_sound
FROM names LEFT JOIN per_key USING ("table")
GROUP BY 1, 2
