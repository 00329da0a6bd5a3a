-- uses: landed_fields, declared_columns
SELECT table_name, field_name, json_type, count(DISTINCT line_id) AS lines,
       min(batch_at) AS first_batch_at, max(batch_at) AS last_batch_at,
       column_type IS NOT NULL AS declared
FROM landing_lines
JOIN landed_fields USING (line_id)
LEFT JOIN declared_columns USING (table_name, field_name)
GROUP BY ALL
