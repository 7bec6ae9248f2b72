WITH referrals AS @query(enrich_referrals),
instants AS (
    SELECT referral_id, referral_at AS instant FROM referrals
    UNION SELECT referral_id, transaction_at FROM referrals WHERE transaction_at > referral_at
    UNION SELECT referral_id, created_at FROM referrals
    JOIN user_referral_logs ON user_referral_id = referral_id AND created_at > referral_at
), grants AS (
    SELECT referral_id, instant, if(is_reward_granted, created_at, NULL) AS granted_at
    FROM instants LEFT JOIN user_referral_logs
        ON user_referral_id = referral_id AND coalesce(created_at <= instant, true)
    QUALIFY row_number() OVER (
        PARTITION BY referral_id, instant ORDER BY created_at DESC NULLS FIRST, id DESC
    ) = 1
), cases AS (
    SELECT * REPLACE (
               granted_at AS reward_granted_at,
               if(transaction_at > instant, NULL, transaction_status) AS transaction_status,
               if(transaction_at > instant, NULL, transaction_type) AS transaction_type
           ),
           if(transaction_at > instant, NULL, transaction_at) AS paid_at,
           referral_at AS referral_clock, paid_at AS payment_clock
    FROM referrals JOIN grants USING (referral_id)
), changes AS (
    FROM @query(fraud_rules)
    QUALIFY business_logic_reason IS DISTINCT FROM
        lag(business_logic_reason) OVER (PARTITION BY referral_id ORDER BY instant)
)
SELECT referral_id, (row_number() OVER in_time)::INTEGER AS period_no, instant AS from_at,
       lead(instant) OVER in_time AS to_at, is_business_logic_valid, business_logic_reason
FROM changes
WINDOW in_time AS (PARTITION BY referral_id ORDER BY instant)
