WITH personal(table_name, row_id, person, referrer, called, reached) AS (
    SELECT 'user_referrals', referral_id, referee_id, referrer_id, @fold(referee_name),
           lower(referee_phone)
    FROM user_referrals
    UNION ALL
    SELECT 'user_logs', id::VARCHAR, user_id, NULL, @fold(name), lower(phone_number) FROM user_logs
    UNION ALL
    SELECT 'lead_logs', id::VARCHAR, lead_id, NULL, NULL, NULL FROM lead_logs
)
SELECT table_name, row_id,
       if(person = '', '', sha256('demo|id|' || person)[:32]) AS person_id,
       if(referrer = '', '', sha256('demo|id|' || referrer)[:32]) AS referrer_id,
       if(called = '', '', sha256('demo|name|' || called)[:32]) AS name,
       if(reached = '', '', sha256('demo|phone|' || reached)[:32]) AS phone,
       count(*) AS copies
FROM personal GROUP BY ALL
