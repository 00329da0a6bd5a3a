-- uses: landed_fields
SELECT line_id,
       max(amount) FILTER (field_name = 'revenue' AND isfinite(amount)) AS revenue,
       max(amount) FILTER (field_name = 'discount_amount' AND isfinite(amount)) AS discount_amount
FROM landing_lines
LEFT JOIN (SELECT *, TRY_CAST(text AS DOUBLE) AS amount FROM landed_fields) USING (line_id)
WHERE table_name = 'subscription_details'
GROUP BY line_id
