SELECT id, created_at, @timestamp(created_at) AS as_timestamp, @date(created_at) AS as_date
FROM lead_logs
