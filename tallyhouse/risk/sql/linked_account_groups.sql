-- uses: neighbours
WITH RECURSIVE reach (origin, user_id) AS (
    SELECT user_id, user_id
    FROM (
        SELECT user_id FROM raw_user
        UNION SELECT user_id FROM raw_bank
        UNION SELECT user_id FROM raw_credit_card
    )
    WHERE user_id IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reach JOIN neighbours USING (user_id)
)
SELECT origin AS user_id, min(reach.user_id) AS group_id, count(*) AS group_size
FROM reach
GROUP BY origin
