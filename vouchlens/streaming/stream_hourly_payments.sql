SELECT date_trunc('hour', transaction_at) AS hour_start, @strip(transaction_location) AS club,
       count(*) AS payments, count(*) FILTER (@fold(transaction_status) = 'paid') AS paid,
       count(*) FILTER (@fold(transaction_status) = 'paid' AND @fold(transaction_type) = 'new')
           AS paid_new
FROM (SELECT DISTINCT * FROM paid_transactions WHERE transaction_at IS NOT NULL)
GROUP BY 1, 2
