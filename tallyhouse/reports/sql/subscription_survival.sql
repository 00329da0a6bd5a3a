-- uses: subscription_timeline
WITH users AS (
    SELECT first(plan ORDER BY step) AS plan, min(stamp) AS started,
           min(stamp) FILTER (status = 'Cancelled') AS ended
    FROM subscription_timeline
    GROUP BY user_id
),
durations AS (
    SELECT plan, ended,
           coalesce(ended, (SELECT max(stamp) FROM subscription_timeline))::DATE
               - started::DATE AS days
    FROM users
),
steps AS (
    SELECT plan, days,
           (SELECT count(*) FROM durations
            WHERE plan IS NOT DISTINCT FROM this.plan AND days >= this.days) AS at_risk,
           cancelled
    FROM (SELECT plan, days, count(ended) AS cancelled FROM durations GROUP BY ALL) AS this
    WHERE cancelled > 0
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY plan ORDER BY days) AS survival
FROM steps
