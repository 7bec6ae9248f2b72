WITH steps AS (
    SELECT lead_id, @fold(current_status) AS to_status,
           lag(to_status) OVER (PARTITION BY lead_id ORDER BY id) AS from_status,
           EXISTS (FROM user_referrals WHERE referee_id = lead_id) AS referred
    FROM lead_logs
    WHERE lead_id IS NOT NULL AND to_status != ''
)
SELECT referred, from_status, to_status, count(*) AS moves, count(DISTINCT lead_id) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY referred, from_status) AS share
FROM steps
WHERE from_status != to_status
GROUP BY 1, 2, 3
