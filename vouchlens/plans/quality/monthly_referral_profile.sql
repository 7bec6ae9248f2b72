WITH months AS (
    SELECT first_day, column_name, count(*) AS num_rows, count(*) - count(cell) AS null_count,
           count(DISTINCT cell) AS distinct_count, null_count / num_rows AS null_share
    FROM (
        SELECT date_trunc('month', referral_at) AS first_day, COLUMNS(*)::VARCHAR
        FROM user_referrals
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE first_day)))
    GROUP BY first_day, column_name
)
SELECT coalesce(@month(m.first_day), 'unknown') AS referral_month, m.column_name AS "column",
       m.num_rows, m.null_count, m.distinct_count, m.null_share,
       p.null_share AS previous_null_share
FROM months m
LEFT JOIN months p
  ON p.column_name = m.column_name AND p.first_day + INTERVAL 1 MONTH = m.first_day
