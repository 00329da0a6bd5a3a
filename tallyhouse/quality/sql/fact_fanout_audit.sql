-- uses: purchases
WITH buyers AS
    (SELECT user_id, count(*) AS detail_rows, sum(net) AS net FROM purchases GROUP BY ALL),
counted AS (
    SELECT *,
           (SELECT count(*) FROM raw_subscription WHERE user_id = buyers.user_id)
               AS subscription_rows,
           (SELECT count(*) FROM raw_credit_card WHERE user_id = buyers.user_id) AS card_rows,
           (SELECT count(*) FROM raw_stripe WHERE user_id = buyers.user_id) AS stripe_rows,
           (SELECT count(*) FROM raw_bank WHERE user_id = buyers.user_id) AS bank_rows
    FROM buyers
)
SELECT * EXCLUDE (net),
       greatest(subscription_rows, 1) * greatest(card_rows, 1)
           * greatest(stripe_rows, 1) * greatest(bank_rows, 1) AS factor,
       detail_rows * (factor - 1) AS surplus_facts,
       round(net * (factor - 1), 2)::DOUBLE AS surplus_net
FROM counted
WHERE factor > 1
