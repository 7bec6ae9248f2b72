WITH RECURSIVE claims AS (FROM user_referrals WHERE referrer_id != referee_id),
parents AS (
    SELECT person_id, (
        SELECT referrer_id FROM claims WHERE referee_id = person_id
        ORDER BY referral_at NULLS LAST, referral_id LIMIT 1
    ) AS parent_id
    FROM (SELECT referrer_id AS person_id FROM claims UNION SELECT referee_id FROM claims)
), traced AS (
    SELECT person_id, person_id AS root_id, [person_id] AS line FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.person_id, root_id, list_append(line, p.person_id)
    FROM traced t JOIN parents p ON p.parent_id = t.person_id
), below AS (
    SELECT person_id, count(*) - 1 AS downline
    FROM (SELECT unnest(line) AS person_id FROM traced) GROUP BY 1
)
SELECT person_id, parent_id, root_id, (len(line) - 1)::INTEGER AS depth, downline
FROM parents LEFT JOIN traced USING (person_id) LEFT JOIN below USING (person_id)
