WITH RECURSIVE arrows AS (
    SELECT DISTINCT referral_id, referrer_id, referee_id FROM user_referrals
    WHERE referrer_id != referee_id
), reach(one, other) AS (
    SELECT referrer_id, referee_id FROM arrows
    UNION
    SELECT one, referee_id FROM reach JOIN arrows ON referrer_id = other
), members AS (
    SELECT one AS person_id, min(other) AS circle_id, count(*) AS circle_size
    FROM (SELECT one, other FROM reach INTERSECT SELECT other, one FROM reach)
    GROUP BY one
), inside AS (
    SELECT a.circle_id, count(*) AS inner_referrals
    FROM arrows
    JOIN members a ON a.person_id = referrer_id
    JOIN members b ON b.person_id = referee_id AND b.circle_id = a.circle_id
    GROUP BY 1
)
SELECT members.*, inner_referrals FROM members JOIN inside USING (circle_id)
