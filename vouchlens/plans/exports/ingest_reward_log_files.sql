SELECT drop_id, line_no, @integer(f['id']) AS id, f['user_referral_id'] AS user_referral_id,
       f['source_transaction_id'] AS source_transaction_id,
       @timestamp(f['created_at']) AS created_at,
       if(
           list_contains(header, 'is_reward_granted'),
           @flag(f['is_reward_granted']),
           @flag(f['reward_granted'])
       ) AS is_reward_granted,
       CASE
           WHEN list_contains(header, 'reward_granted_at') THEN @timestamp(f['reward_granted_at'])
           WHEN is_reward_granted THEN created_at
       END AS reward_granted_at
FROM @query(accepted_records)
WHERE file_name = 'user_referral_logs.csv'
