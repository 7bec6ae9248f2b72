SELECT user_id, id, @title(name) AS name, @title(phone_number) AS phone_number,
       @strip(homeclub) AS homeclub, timezone_homeclub, membership_expired_date,
       coalesce(is_deleted, false) AS is_deleted,
       count(*) OVER (PARTITION BY user_id) AS snapshots
FROM user_logs
WHERE user_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY user_id)
