SELECT * EXCLUDE (reasons), reasons = '' AS accepted, reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN id IS NULL THEN 'null_id' END,
        CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
        CASE WHEN user_id IS NOT NULL
                  AND NOT EXISTS (FROM raw_user WHERE user_id = purchase.user_id)
             THEN 'unknown_user' END,
        CASE WHEN revenue NOT BETWEEN 10 AND 1000 THEN 'revenue_range' END,
        CASE WHEN quantity NOT BETWEEN 1 AND 10 THEN 'quantity_range' END,
        CASE WHEN discount_amount NOT BETWEEN 0 AND 100 THEN 'discount_range' END,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END
    ) AS reasons
    FROM raw_subscription_details AS purchase
)
