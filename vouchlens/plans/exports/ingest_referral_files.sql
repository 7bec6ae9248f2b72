SELECT drop_id, line_no, f['referral_id'] AS referral_id,
       @timestamp(f['referral_at']) AS referral_at, f['referee_id'] AS referee_id,
       f['referee_name'] AS referee_name, f['referee_phone'] AS referee_phone,
       @integer(f['referral_reward_id']) AS referral_reward_id,
       f['referral_source'] AS referral_source, f['referrer_id'] AS referrer_id,
       f['transaction_id'] AS transaction_id, @timestamp(f['updated_at']) AS updated_at,
       @integer(f['user_referral_status_id']) AS user_referral_status_id,
       (
           list_count([
               f['referral_at'], f['updated_at'], f['referral_reward_id'],
               f['user_referral_status_id']
           ])
           - list_count([referral_at, updated_at])
           - list_count([referral_reward_id, user_referral_status_id])
       )::INTEGER AS unreadable
FROM @query(accepted_records)
WHERE file_name = 'user_referrals.csv'
