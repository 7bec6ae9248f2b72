SELECT *, NULL::BIGINT AS update_id FROM user_referrals
UNION BY NAME
SELECT * EXCLUDE (extracted_on) FROM referral_updates
