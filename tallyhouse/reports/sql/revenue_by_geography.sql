-- uses: purchases, stg_user
SELECT (3 - grouping(country) - grouping(state) - grouping(city))::BIGINT AS depth,
       country, state, city, count(*) AS purchases, count(DISTINCT user_id) AS users,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM purchases LEFT JOIN stg_user USING (user_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
