WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS record FROM landing_lines
)
SELECT line_id, field.key AS field_name, field.value ->> '$' AS text,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type)
       END AS json_type
FROM objects, json_each(record) AS field
WHERE json_type(record) = 'OBJECT'
