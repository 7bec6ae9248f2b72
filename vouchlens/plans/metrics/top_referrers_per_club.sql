SELECT referrer_homeclub AS club, @month(referral_at) AS referral_month,
       (row_number() OVER (
           PARTITION BY club, referral_month ORDER BY count(*) DESC, max(referral_at), referrer_id
       ))::INTEGER AS place,
       referrer_id, count(*) AS passed
FROM @query(classified_referrals)
WHERE valid_1 AND referrer_homeclub IS NOT NULL
GROUP BY club, referral_month, referrer_id
QUALIFY place <= 3
