-- uses: neighbours
WITH RECURSIVE reached (user_id, hops, nearest_blocked) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id
    FROM raw_subscription
    WHERE status = 'Blocked' AND user_id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_blocked)
    FROM reached JOIN neighbours USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
