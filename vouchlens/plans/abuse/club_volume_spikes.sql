WITH per_referrer AS (
    SELECT homeclub AS club, referral_at::DATE AS referral_date, referrer_id,
           count(DISTINCT referral_id) AS n
    FROM user_referrals JOIN @query(current_members) ON user_id = referrer_id
    WHERE homeclub IS NOT NULL AND referral_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT club, referral_date, sum(n)::BIGINT AS referrals,
           first(referrer_id ORDER BY n DESC, referrer_id) AS top_referrer_id,
           max(n) AS top_referrals
    FROM per_referrer GROUP BY ALL
), compared AS (
    SELECT *, min(referral_date) OVER (PARTITION BY club) AS first_date, (
        SELECT coalesce(sum(e.referrals), 0) FROM days e
        WHERE e.club = d.club AND d.referral_date - e.referral_date BETWEEN 1 AND 28
    ) AS earlier
    FROM days d
)
SELECT club, referral_date, referrals, earlier / 28 AS baseline, top_referrer_id, top_referrals
FROM compared
WHERE referrals >= 5 AND referrals * 28 > 3 * earlier AND referral_date - first_date >= 28
