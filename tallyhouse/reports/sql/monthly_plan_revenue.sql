-- uses: pairs, int_date
WITH months AS (
    SELECT plan, year, month, count(*) AS facts, sum(net) AS net, year * 12 + month AS serial
    FROM pairs LEFT JOIN int_date USING (date_id)
    GROUP BY ALL
)
SELECT plan, year, month, facts, net::DOUBLE AS net_revenue,
       (SELECT sum(net) FROM months
        WHERE plan IS NOT DISTINCT FROM this.plan AND serial <= this.serial
       )::DOUBLE AS running_net_revenue,
       (SELECT net FROM months
        WHERE plan IS NOT DISTINCT FROM this.plan AND serial = this.serial - 1
       )::DOUBLE AS previous_net_revenue
FROM months AS this
