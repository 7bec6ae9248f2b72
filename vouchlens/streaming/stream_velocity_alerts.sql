SELECT referrer_id,
       time_bucket(INTERVAL 15 MINUTE, referral_at) - to_minutes(minutes_back) AS window_start,
       count(DISTINCT referral_id) AS referrals,
       min(referral_at) AS first_at, max(referral_at) AS last_at
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM user_referrals)
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
GROUP BY 1, 2
HAVING referrals >= 5
