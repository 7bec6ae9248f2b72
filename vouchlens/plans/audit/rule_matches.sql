SELECT referral_id, valid_1, valid_2, invalid_1, invalid_2, invalid_3, invalid_4, invalid_5
FROM @query(classified_referrals)
