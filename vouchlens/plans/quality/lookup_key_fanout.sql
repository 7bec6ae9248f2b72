WITH referrals AS (SELECT DISTINCT * FROM user_referrals),
referring(link, key) AS (
    SELECT unnest(['log', 'payment', 'referrer', 'referee', 'lead']),
           unnest([referral_id, transaction_id, referrer_id, referee_id, referee_id])
    FROM referrals
), lookup_rows(link, key) AS (
    SELECT 'log', user_referral_id FROM user_referral_logs
    UNION ALL SELECT 'payment', transaction_id FROM paid_transactions
    UNION ALL SELECT unnest(['referrer', 'referee']), user_id FROM user_logs
    UNION ALL SELECT 'lead', lead_id FROM lead_logs
), sizes AS (
    SELECT link, key, count(*) AS n FROM lookup_rows WHERE key IS NOT NULL GROUP BY ALL
), matches AS (
    SELECT link, coalesce(n, 1) AS n FROM referring LEFT JOIN sizes USING (link, key)
)
SELECT link,
       (SELECT count(*) FROM sizes s WHERE s.link = l.link) AS lookup_keys,
       (SELECT count(*) FROM sizes s WHERE s.link = l.link AND n > 1) AS repeated_keys,
       (SELECT coalesce(max(n), 0) FROM sizes s WHERE s.link = l.link) AS max_rows_per_key,
       (SELECT count(*) FROM matches m WHERE m.link = l.link AND n > 1) AS multiplied_referrals,
       (SELECT coalesce(sum(n), 0) FROM matches m WHERE m.link = l.link)::BIGINT AS joined_rows
FROM unnest(['log', 'payment', 'referrer', 'referee', 'lead']) l(link)
