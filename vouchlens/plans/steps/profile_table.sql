WITH profiled AS (FROM user_referrals)
SELECT 'user_referrals' AS "table", * FROM @query(column_profile)
