SELECT user_id AS referrer_id, name AS referrer_name, phone_number AS referrer_phone_number,
       homeclub AS referrer_homeclub, timezone_homeclub AS referrer_timezone_homeclub,
       membership_expired_date AS referrer_membership_expired_date,
       is_deleted AS referrer_is_deleted
FROM @query(current_members)
