WITH RECURSIVE credits AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY referee_id) AS part
    FROM (
        SELECT DISTINCT referee_id, referrer_id FROM user_referrals WHERE referrer_id != referee_id
    )
), people AS (
    SELECT person_id, count(*) OVER () AS n,
           person_id NOT IN (SELECT referee_id FROM credits) AS is_unreferred
    FROM (SELECT referrer_id AS person_id FROM credits UNION SELECT referee_id FROM credits)
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM people
    UNION ALL
    SELECT person_id, n, is_unreferred, iteration + 1,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_unreferred, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT referrer_id, sum(score * part) AS received
        FROM scores JOIN credits ON referee_id = person_id GROUP BY 1
    ) ON referrer_id = person_id
    WHERE iteration < 20
)
SELECT person_id, score AS influence,
       (SELECT count(*) FROM credits WHERE referrer_id = person_id) AS direct_referees
FROM scores
WHERE iteration = 20
