-- uses: facts_with_subscriptions
SELECT *, revenue::DECIMAL(38, 6) - discount_amount::DECIMAL(38, 6) AS net
FROM facts_with_subscriptions
