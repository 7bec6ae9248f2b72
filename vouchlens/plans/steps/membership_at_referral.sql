SELECT referral_id, membership_expired_date, referral_at, membership AS membership_current
FROM @query(classified_referrals)
