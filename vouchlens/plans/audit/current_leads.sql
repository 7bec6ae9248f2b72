SELECT lead_id, id, source_category, @title(preferred_location) AS preferred_location,
       timezone_location, @title(current_status) AS current_status,
       count(*) OVER (PARTITION BY lead_id) AS snapshots
FROM lead_logs
WHERE lead_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY lead_id)
