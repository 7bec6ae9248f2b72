WITH referrals AS (
    SELECT DISTINCT * FROM user_referrals
), happenings AS (
    SELECT referral_id, 'payment' AS event, transaction_at AS happened_at
    FROM referrals JOIN paid_transactions USING (transaction_id)
    UNION ALL SELECT referral_id, 'update', updated_at FROM referrals
    UNION ALL SELECT user_referral_id, 'reward_check', created_at FROM user_referral_logs
    UNION ALL SELECT referral_id, 'staff_review', reviewed_at FROM referral_reviews
)
SELECT referral_id, referrer_id, referral_at, event, min(happened_at) AS event_at,
       (epoch_us(referral_at) - epoch_us(event_at)) / 1e6 AS seconds_early
FROM referrals JOIN happenings USING (referral_id)
WHERE happened_at < referral_at
GROUP BY referral_id, referrer_id, referral_at, event
