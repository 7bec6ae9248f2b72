SELECT DISTINCT referral_id, referee_name, @title(referee_name) AS title_cased FROM user_referrals
