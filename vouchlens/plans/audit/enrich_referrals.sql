SELECT r.referral_id, r.referral_at, r.updated_at, r.referral_source,
       CASE r.referral_source
           WHEN 'User Sign Up' THEN 'Online'
           WHEN 'Draft Transaction' THEN 'Offline'
           WHEN 'Lead' THEN l.source_category
       END AS referral_source_category,
       r.referee_id, @title(r.referee_name) AS referee_name,
       @title(r.referee_phone) AS referee_phone,
       s.description AS referral_status, v.reward_value, g.reward_granted_at,
       r.transaction_id, p.transaction_status, p.transaction_at, p.transaction_location,
       p.timezone_transaction, p.transaction_type,
       r.referrer_id, m.name AS referrer_name, m.phone_number AS referrer_phone_number,
       m.homeclub AS referrer_homeclub, m.timezone_homeclub, m.membership_expired_date,
       m.is_deleted, l.timezone_location
FROM (SELECT DISTINCT * FROM user_referrals) r
JOIN @query(referral_reward_values) v ON v.referral_id = r.referral_id
LEFT JOIN user_referral_statuses s ON s.id = r.user_referral_status_id
LEFT JOIN @query(latest_referral_log) g ON g.user_referral_id = r.referral_id
LEFT JOIN (SELECT DISTINCT * FROM paid_transactions) p ON p.transaction_id = r.transaction_id
LEFT JOIN @query(current_members) m ON m.user_id = r.referrer_id
LEFT JOIN @query(current_leads) l ON l.lead_id = r.referee_id
