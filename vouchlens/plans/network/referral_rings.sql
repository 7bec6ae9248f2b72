WITH RECURSIVE holdings(referrer_id, value) AS (
    SELECT referrer_id, 'phone ' || lower(referee_phone) FROM user_referrals
    WHERE referrer_id IS NOT NULL AND referee_phone != ''
    UNION
    SELECT referrer_id, 'payment ' || transaction_id FROM user_referrals
    WHERE referrer_id IS NOT NULL AND transaction_id != ''
), stars(one, other) AS (
    SELECT referrer_id, min(referrer_id) OVER (PARTITION BY value) FROM holdings
), links AS (
    SELECT one, other FROM stars UNION SELECT other, one FROM stars
), smallest(referrer_id, ring_id) USING KEY (referrer_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(s.ring_id)
    FROM smallest s
    JOIN links ON one = s.referrer_id
    JOIN recurring.smallest known ON known.referrer_id = other AND s.ring_id < known.ring_id
    GROUP BY other
)
SELECT referrer_id, ring_id, count(*) OVER ring AS ring_size,
       (sum(count(DISTINCT referral_id)) OVER ring)::BIGINT AS ring_referrals
FROM smallest JOIN user_referrals USING (referrer_id)
GROUP BY referrer_id, ring_id
WINDOW ring AS (PARTITION BY ring_id)
QUALIFY ring_size > 1
