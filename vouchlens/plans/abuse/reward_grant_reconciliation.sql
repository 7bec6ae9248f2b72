SELECT user_referral_id, finding, grants
FROM (
    SELECT user_referral_id, count(*) AS grants,
           bool_or(referral_id IS NULL) AS unknown_referral, count(*) > 1 AS granted_twice,
           bool_or(NOT latest.is_reward_granted) AS taken_back,
           bool_or(referral_id IS NOT NULL AND referral_reward_id IS NULL) AS no_reward,
           bool_or(
               referral_id IS NOT NULL AND g.source_transaction_id IS NOT NULL
               AND g.source_transaction_id IS DISTINCT FROM transaction_id
           ) AS other_payment
    FROM user_referral_logs g
    JOIN @query(latest_referral_log) latest USING (user_referral_id)
    LEFT JOIN (SELECT DISTINCT * FROM user_referrals) ON referral_id = user_referral_id
    WHERE g.is_reward_granted
    GROUP BY 1
)
UNPIVOT (holds FOR finding IN (
    unknown_referral, granted_twice, taken_back, no_reward, other_payment
))
WHERE holds
