SELECT *, @local(transaction_at, zone) AS local_at
FROM (
    SELECT DISTINCT transaction_id, transaction_at,
           coalesce(timezone_transaction, 'Asia/Jakarta') AS zone
    FROM paid_transactions
)
