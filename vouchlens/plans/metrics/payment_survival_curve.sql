WITH durations AS (
    SELECT DISTINCT referral_id, referral_source,
           coalesce(@fold(transaction_status) = 'paid' AND transaction_at >= referral_at, false)
               AS converts,
           ((epoch_us(if(converts, transaction_at, greatest(
               (SELECT max(referral_at) FROM user_referrals),
               (SELECT max(transaction_at) FROM paid_transactions)
           ))) - epoch_us(referral_at)) // 86_400_000_000)::INTEGER AS age_days
    FROM user_referrals LEFT JOIN paid_transactions USING (transaction_id)
    WHERE referral_at IS NOT NULL
), steps AS (
    SELECT referral_source, age_days, at_risk, count(*) AS converted
    FROM (
        SELECT *, count(*) OVER (PARTITION BY referral_source ORDER BY age_days DESC) AS at_risk
        FROM durations
    )
    WHERE converts
    GROUP BY ALL
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY referral_source ORDER BY age_days)
              AS unpaid_share
FROM steps
