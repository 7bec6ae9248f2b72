-- The ordinary audit, on tables whose ids carry their drop as a prefix so that drops never mix.
WITH records AS (
    SELECT *, drop_id || ':' AS tag,
           CASE file_name
               WHEN 'user_referrals.csv' THEN f['referral_id']
               WHEN 'paid_transactions.csv' THEN f['transaction_id']
               ELSE @integer(f['id'])::VARCHAR
           END AS key
    FROM @query(accepted_records)
    WHERE key IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY drop_id, file_name, key)
), user_referrals AS (
    SELECT r.* REPLACE (
        tag || referral_id AS referral_id, tag || referee_id AS referee_id,
        tag || referrer_id AS referrer_id, tag || transaction_id AS transaction_id,
        tag || referral_reward_id AS referral_reward_id,
        tag || user_referral_status_id AS user_referral_status_id
    )
    FROM @query(ingest_referral_files) r
    JOIN records USING (drop_id, line_no)
    WHERE file_name = 'user_referrals.csv'
), user_referral_logs AS (
    SELECT id, tag || l.user_referral_id AS user_referral_id, source_transaction_id,
           reward_granted_at AS created_at, true AS is_reward_granted
    FROM @query(ingest_reward_log_files) l
    JOIN records USING (drop_id, line_no)
    WHERE file_name = 'user_referral_logs.csv'
    QUALIFY row_number() OVER (
        PARTITION BY drop_id, l.user_referral_id ORDER BY l.created_at DESC NULLS FIRST, id DESC
    ) = 1
), user_referral_statuses AS (
    SELECT tag || key AS id, f['description'] AS description
    FROM records WHERE file_name = 'user_referral_statuses.csv'
), referral_rewards AS (
    SELECT tag || key AS id, f['reward_value'] AS reward_value
    FROM records WHERE file_name = 'referral_rewards.csv'
), paid_transactions AS (
    SELECT tag || key AS transaction_id, f['transaction_status'] AS transaction_status,
           @timestamp(f['transaction_at']) AS transaction_at,
           f['transaction_location'] AS transaction_location,
           f['timezone_transaction'] AS timezone_transaction,
           f['transaction_type'] AS transaction_type
    FROM records WHERE file_name = 'paid_transactions.csv'
), user_logs AS (
    SELECT m.* REPLACE (tag || user_id AS user_id)
    FROM @query(ingest_member_files) m
    JOIN records USING (drop_id, line_no)
    WHERE file_name = 'user_logs.csv'
), lead_logs AS (
    SELECT @integer(key) AS id, tag || f['lead_id'] AS lead_id,
           f['source_category'] AS source_category, f['preferred_location'] AS preferred_location,
           f['timezone_location'] AS timezone_location, f['current_status'] AS current_status
    FROM records WHERE file_name = 'lead_log.csv'
), places AS (
    SELECT referral_id, tier, split_part(referral_id, ':', 1)::BIGINT AS drop_id,
           strpos(referral_id, ':') + 1 AS id_start,
           row_number() OVER (
               PARTITION BY drop_id ORDER BY referral_at NULLS LAST, referral_id
           ) AS number,
           row_number() OVER (
               PARTITION BY drop_id
               ORDER BY tier, ranked_payment_at DESC NULLS LAST, referral_at DESC NULLS LAST,
                        referral_id
           ) AS list_position
    FROM @query(classified_referrals)
)
SELECT drop_id, d.* REPLACE (
    number AS referral_details_id, d.referral_id[id_start:] AS referral_id,
    referrer_id[id_start:] AS referrer_id, referee_id[id_start:] AS referee_id,
    transaction_id[id_start:] AS transaction_id
)
FROM @query(referral_details) d
JOIN places ON places.referral_id = d.referral_id
WHERE tier = 1 OR list_position <= 46
