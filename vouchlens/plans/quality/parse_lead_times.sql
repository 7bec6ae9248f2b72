SELECT id, @timestamp(created_at) AS created_at_utc,
       CASE
           WHEN coalesce(trim(created_at, ' '), '') = '' THEN 'missing'
           WHEN created_at_utc IS NULL THEN 'unreadable'
           ELSE 'parsed'
       END AS outcome
FROM lead_logs
