SELECT DISTINCT referral_id, user_referral_status_id, description AS referral_status
FROM user_referrals LEFT JOIN user_referral_statuses ON id = user_referral_status_id
