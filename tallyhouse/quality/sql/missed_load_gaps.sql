-- uses: load_stamp_log
WITH slots AS (
    SELECT DISTINCT table_name, time_bucket(INTERVAL 2 HOUR, loaded_at) AS slot
    FROM load_stamp_log
    WHERE loaded_at IS NOT NULL
),
steps AS (
    SELECT table_name, slot + INTERVAL 2 HOUR AS gap_start,
           lead(slot) OVER (PARTITION BY table_name ORDER BY slot) AS gap_end
    FROM slots
)
SELECT *, date_diff('hour', gap_start, gap_end) // 2 AS missed_loads
FROM steps
WHERE gap_end > gap_start
