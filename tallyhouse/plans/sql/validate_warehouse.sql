-- uses: source_quality_report, model_quality_report
SELECT layer, table_name, count(*) AS checks, count(*) FILTER (failures > 0) AS failed_checks,
       sum(failures)::BIGINT AS failures, failed_checks = 0 AS passed
FROM (
    SELECT 'raw' AS layer, * FROM source_quality_report
    UNION ALL SELECT 'intermediate', * FROM model_quality_report
)
GROUP BY layer, table_name
