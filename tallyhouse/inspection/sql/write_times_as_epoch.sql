SELECT record_id, dt_current_timestamp, floor(epoch(written_at))::BIGINT AS written FROM feed_user
