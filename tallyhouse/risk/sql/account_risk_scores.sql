-- uses: identifier_links
WITH RECURSIVE users AS (
    SELECT user_id, bool_or(status IS NOT DISTINCT FROM 'Blocked') AS blocked
    FROM (
        SELECT user_id, status FROM raw_subscription
        UNION ALL SELECT user_id, NULL FROM raw_user
        UNION ALL SELECT user_id, NULL FROM raw_bank
        UNION ALL SELECT user_id, NULL FROM raw_credit_card
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
scores (step, user_id, blocked, risk) AS (
    SELECT 0, user_id, blocked, blocked::DOUBLE FROM users
    UNION ALL
    SELECT step + 1, user_id, blocked,
           coalesce(0.15 * blocked::DOUBLE + 0.85 * avg(held) FILTER (kind IS NOT NULL),
                    blocked::DOUBLE)
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY kind, value) AS held
        FROM scores LEFT JOIN identifier_links USING (user_id)
        WHERE step < 10
    )
    GROUP BY step, user_id, blocked
)
SELECT user_id, blocked, risk FROM scores WHERE step = 10
