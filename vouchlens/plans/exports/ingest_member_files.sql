SELECT drop_id, line_no, @integer(f['id']) AS id, f['user_id'] AS user_id, f['name'] AS name,
       f['phone_number'] AS phone_number, f['homeclub'] AS homeclub,
       f['timezone_homeclub'] AS timezone_homeclub,
       @date(f['membership_expired_date']) AS membership_expired_date,
       @flag(f['is_deleted']) AS is_deleted
FROM @query(accepted_records)
WHERE file_name = 'user_logs.csv'
