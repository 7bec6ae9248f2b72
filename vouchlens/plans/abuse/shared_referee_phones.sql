SELECT *, (
    SELECT count(*) FROM @query(last_member_snapshots) WHERE lower(phone_number) = phone
) AS members
FROM (
    SELECT lower(referee_phone) AS phone, count(*) AS referrals,
           count(DISTINCT referee_id) AS referees, count(DISTINCT referrer_id) AS referrers,
           count(DISTINCT nullif(@fold(referee_name), '')) AS names,
           min(referral_at) AS first_at, max(referral_at) AS last_at
    FROM (SELECT DISTINCT * FROM user_referrals WHERE referee_phone != '')
    GROUP BY 1
    HAVING referrals > 1
)
