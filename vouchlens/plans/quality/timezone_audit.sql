WITH recorded AS (
    SELECT 'user_logs' AS source_table, @strip(homeclub) AS club, timezone_homeclub AS zone
    FROM user_logs
    UNION ALL
    SELECT 'lead_logs', @strip(preferred_location), timezone_location FROM lead_logs
    UNION ALL
    SELECT 'paid_transactions', @strip(transaction_location), timezone_transaction
    FROM (SELECT DISTINCT * FROM paid_transactions)
), usual AS (
    SELECT club, zone AS usual_zone
    FROM recorded
    WHERE @known_zone(zone)
    GROUP BY club, zone
    QUALIFY row_number() OVER (PARTITION BY club ORDER BY count(*) DESC, zone) = 1
)
SELECT source_table, club, zone, num_rows,
       CASE WHEN zone IS NULL THEN 'missing' WHEN @known_zone(zone) THEN 'valid' ELSE 'invalid' END
           AS zone_state,
       usual_zone
FROM (SELECT source_table, club, zone, count(*) AS num_rows FROM recorded GROUP BY ALL)
LEFT JOIN usual USING (club)
