WITH pauses AS (
    SELECT *, created_at > INTERVAL 30 MINUTE + lag(created_at) OVER (
        PARTITION BY user_referral_id ORDER BY created_at, id
    ) AS after_pause
    FROM user_referral_logs
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (
        PARTITION BY user_referral_id ORDER BY created_at, id
    ) AS session_no
    FROM pauses
)
SELECT user_referral_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS logs,
       count(*) FILTER (is_reward_granted) AS grants
FROM numbered
GROUP BY user_referral_id, session_no
