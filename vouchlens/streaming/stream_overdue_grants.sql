WITH watched AS (
    SELECT DISTINCT referral_id, referrer_id, referral_at + INTERVAL 168 HOUR AS due_at
    FROM user_referrals JOIN user_referral_statuses ON id = user_referral_status_id
    WHERE referral_reward_id IS NOT NULL AND @fold(description) = 'berhasil'
)
SELECT * FROM watched
WHERE due_at < (SELECT max(created_at) FROM user_referral_logs)
  AND NOT EXISTS (
      FROM user_referral_logs
      WHERE user_referral_id = referral_id AND is_reward_granted AND created_at <= due_at
  )
