WITH states AS (
    SELECT user_id, id, @strip(homeclub) AS homeclub, membership_expired_date,
           coalesce(is_deleted, false) AS is_deleted
    FROM user_logs WHERE user_id IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) - row_number() OVER (
        PARTITION BY user_id, homeclub, membership_expired_date, is_deleted ORDER BY id
    ) AS island
    FROM states
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(id)) AS version,
       homeclub, membership_expired_date, is_deleted, min(id) AS first_id, max(id) AS last_id,
       count(*) AS snapshots, max(id) = max(max(id)) OVER (PARTITION BY user_id) AS is_current
FROM islands
GROUP BY user_id, homeclub, membership_expired_date, is_deleted, island
