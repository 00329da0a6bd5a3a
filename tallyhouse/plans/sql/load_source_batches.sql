-- uses: landed_fields, declared_columns
WITH mistyped AS (
    SELECT line_id
    FROM landing_lines
    JOIN landed_fields USING (line_id)
    JOIN declared_columns USING (table_name, field_name)
    WHERE text IS NOT NULL AND CASE column_type
        WHEN 'BIGINT'
            THEN NOT regexp_full_match(text, '-?(0|[1-9][0-9]*)')
                OR TRY_CAST(text AS BIGINT) IS NULL
        WHEN 'DOUBLE'
            THEN NOT regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                OR NOT coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
    END
),
judged AS (
    SELECT *,
           CASE WHEN table_name NOT IN (SELECT table_name FROM declared_columns)
                    THEN 'unknown_table'
                WHEN NOT coalesce(json_valid(line_text), false) THEN 'bad_json'
                WHEN json_type(line_text) <> 'OBJECT' THEN 'bad_json'
                WHEN line_id IN (SELECT line_id FROM mistyped) THEN 'bad_type'
                ELSE 'appended'
           END AS outcome
    FROM landing_lines
)
SELECT batch_at, table_name,
       count(*) FILTER (outcome = 'appended') AS appended,
       count(*) FILTER (outcome = 'unknown_table') AS unknown_table,
       count(*) FILTER (outcome = 'bad_json') AS bad_json,
       count(*) FILTER (outcome = 'bad_type') AS bad_type,
       count(DISTINCT text) FILTER (outcome = 'appended') AS users
FROM judged
LEFT JOIN (SELECT line_id, text FROM landed_fields WHERE field_name = 'user_id') USING (line_id)
GROUP BY ALL
