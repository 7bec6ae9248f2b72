SELECT DISTINCT referral_id, referrer_id, coalesce(referee_id = referrer_id, false) AS same_id,
       coalesce(nullif(lower(referee_phone), '') = lower(phone_number), false) AS same_phone,
       coalesce(nullif(@fold(referee_name), '') = @fold(name), false) AS same_name
FROM user_referrals
LEFT JOIN @query(last_member_snapshots) ON user_id = referrer_id
WHERE same_id OR same_phone OR same_name
