WITH entered AS (
    SELECT referrer_id, @fold(referee_name) AS name, count(DISTINCT referral_id) AS referrals
    FROM user_referrals
    WHERE referrer_id IS NOT NULL AND name != ''
    GROUP BY 1, 2
), shortened AS (
    SELECT referrer_id, name, gap, left(name, gap - 1) || substr(name, gap + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS gap FROM entered)
), close_pairs(referrer_id, one, other) AS (
    SELECT referrer_id, a.name, b.name
    FROM shortened a JOIN shortened b USING (referrer_id, gap, rest)
    UNION SELECT referrer_id, name, rest FROM shortened
    UNION SELECT referrer_id, rest, name FROM shortened
)
SELECT p.referrer_id, one AS name_a, other AS name_b,
       a.referrals AS referrals_a, b.referrals AS referrals_b
FROM close_pairs p
JOIN entered a ON a.referrer_id = p.referrer_id AND a.name = one
JOIN entered b ON b.referrer_id = p.referrer_id AND b.name = other
WHERE one < other
