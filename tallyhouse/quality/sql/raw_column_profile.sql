-- uses: declared_columns
WITH cells AS (
    SELECT 'bank' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_bank)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL SELECT 'credit_card', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_credit_card)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stripe', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stripe)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL SELECT 'subscription', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_subscription)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL SELECT 'subscription_details', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_subscription_details)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL SELECT 'user', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_user)
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT 'raw_' || table_name AS table_name, field_name AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(TRY_CAST(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS min_number,
       max(TRY_CAST(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS max_number,
       min(length(value)) FILTER (column_type = 'VARCHAR') AS min_length,
       max(length(value)) FILTER (column_type = 'VARCHAR') AS max_length
FROM declared_columns
LEFT JOIN counted USING (table_name, field_name)
GROUP BY 1, 2
