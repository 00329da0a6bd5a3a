SELECT DISTINCT 'feed_subscription' AS table_name, record_id, written_at, synced_at, id, user_id
FROM feed_subscription
UNION ALL
SELECT DISTINCT 'feed_subscription_details', record_id, written_at, synced_at, id, user_id
FROM feed_subscription_details
UNION ALL
SELECT DISTINCT 'feed_user', record_id, written_at, synced_at, id, user_id
FROM feed_user
