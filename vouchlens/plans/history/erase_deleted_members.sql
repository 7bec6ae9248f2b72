WITH theirs AS (
    SELECT user_id, nullif(@fold(name), '') AS name_key,
           nullif(@fold(phone_number), '') AS phone_key
    FROM user_logs WHERE user_id IN (SELECT user_id FROM @query(current_members) WHERE is_deleted)
), personal(table_name, row_id, person_id, given_name, given_phone) AS (
    SELECT 'user_logs', id::VARCHAR, user_id, name, phone_number FROM user_logs
    UNION ALL
    SELECT 'user_referrals', referral_id, referee_id, referee_name, referee_phone
    FROM user_referrals
    UNION ALL
    SELECT 'referral_updates', update_id::VARCHAR, referee_id, referee_name, referee_phone
    FROM referral_updates
), judged AS (
    SELECT *, EXISTS (FROM theirs WHERE user_id = person_id) OR EXISTS (
        FROM theirs WHERE name_key = @fold(given_name) AND phone_key = @fold(given_phone)
    ) AND table_name != 'user_logs' AS erased
    FROM personal
)
SELECT table_name, row_id, person_id, if(erased, NULL, given_name) AS name,
       if(erased, NULL, given_phone) AS phone, erased, count(*) AS copies
FROM judged GROUP BY ALL
