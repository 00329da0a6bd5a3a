-- uses: pairs, purchases, current_subscription
SELECT plan,
       count(*) FILTER (reported) AS reported_rows,
       (sum(net) FILTER (reported))::DOUBLE AS reported_net,
       count(*) FILTER (NOT reported) AS single_rows,
       (sum(net) FILTER (NOT reported))::DOUBLE AS single_net,
       reported_net / nullif(single_net, 0) AS inflation
FROM (
    SELECT plan, net, true AS reported FROM pairs
    UNION ALL SELECT plan, net, false FROM purchases JOIN current_subscription USING (user_id)
)
GROUP BY plan
