SELECT record_id, dt_current_timestamp, strftime(written_at, '%Y-%m-%d %H:%M:%S') AS written
FROM feed_subscription
