WITH RECURSIVE links(one, other) AS (
    SELECT referrer_id, referee_id FROM user_referrals WHERE referrer_id != referee_id
    UNION
    SELECT referee_id, referrer_id FROM user_referrals WHERE referrer_id != referee_id
), reached(person_id, hops, origin_id) USING KEY (person_id) AS (
    SELECT DISTINCT referrer_id, 0, referrer_id
    FROM user_referrals JOIN @query(staff_labels) USING (referral_id)
    WHERE label AND referrer_id IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(origin_id)
    FROM reached JOIN links ON one = person_id
    WHERE other NOT IN (SELECT person_id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
