-- uses: synced_purchases
SELECT record_id, user_id, written_at, round(net, 2)::DOUBLE AS net_revenue,
       lag(record_id) OVER alike AS repeats_record_id,
       date_diff('microsecond', lag(written_at) OVER alike, written_at) / 1e6 AS seconds_later
FROM synced_purchases
WHERE user_id IS NOT NULL AND round(net, 2) > 0
WINDOW alike AS (PARTITION BY user_id, round(net, 2) ORDER BY written_at, record_id)
QUALIFY seconds_later <= 86400
