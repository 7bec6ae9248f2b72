SELECT referral_id,
       row_number() OVER (ORDER BY referral_at NULLS LAST, referral_id) AS referral_details_id
FROM (SELECT DISTINCT referral_id, referral_at FROM user_referrals)
