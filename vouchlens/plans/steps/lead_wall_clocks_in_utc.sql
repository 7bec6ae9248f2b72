SELECT id,
       if(created_at_utc IS NULL, NULL, try_cast(
           regexp_replace(created_at, '(Z|[+-]\d\d:\d\d) *$', '') AS TIMESTAMP
       )) AS wall_clock,
       created_at_utc
FROM lead_logs JOIN @query(parse_lead_times) USING (id)
