WITH payments AS (
    SELECT DISTINCT transaction_id, @strip(transaction_location) AS club, transaction_at,
           timezone_transaction AS recorded_zone,
           coalesce(timezone_transaction, 'Asia/Jakarta') AS reported_zone
    FROM paid_transactions
), clocks AS (
    SELECT transaction_id, p.club, recorded_zone, usual_zone,
           @local(transaction_at, reported_zone) AS reported_at,
           @local(transaction_at, usual_zone) AS repaired_at
    FROM payments p
    JOIN @query(timezone_audit) z ON z.club = p.club AND z.zone IS NOT DISTINCT FROM recorded_zone
    WHERE source_table = 'paid_transactions' AND zone_state != 'valid' AND usual_zone IS NOT NULL
)
SELECT *, reported_at::DATE != repaired_at::DATE AS changes_day
FROM clocks
WHERE reported_at != repaired_at
