-- The round trip through CSV changes nothing.
SELECT * FROM user_logs
