SELECT DISTINCT transaction_id, @strip(transaction_location) AS club,
       @fold(transaction_status) AS status, @fold(transaction_type) AS type
FROM paid_transactions
