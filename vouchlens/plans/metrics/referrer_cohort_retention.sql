WITH dated AS (
    SELECT referrer_id, referral_at, min(referral_at) OVER (PARTITION BY referrer_id) AS first_at
    FROM (SELECT DISTINCT * FROM user_referrals)
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT referrer_id) OVER (PARTITION BY @month(first_at)) AS cohort_size
    FROM dated
)
SELECT @month(first_at) AS cohort_month,
       date_diff('month', first_at, referral_at)::INTEGER AS months_since, count(*) AS referrals,
       count(DISTINCT referrer_id) AS active_referrers, cohort_size,
       active_referrers / cohort_size AS retention
FROM sized
GROUP BY cohort_month, months_since, cohort_size
