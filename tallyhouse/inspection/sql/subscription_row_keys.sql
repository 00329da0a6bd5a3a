SELECT user_id, id,
       md5(coalesce(user_id, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS row_key
FROM raw_subscription
