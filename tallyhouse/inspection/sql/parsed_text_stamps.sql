SELECT id, dt_current_timestamp,
       CASE WHEN strftime(TRY_CAST(dt_current_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
           = dt_current_timestamp
                 AND length(dt_current_timestamp) = 19 AND dt_current_timestamp >= '0001'
            THEN TRY_CAST(dt_current_timestamp AS TIMESTAMP)
       END AS loaded_at
FROM raw_bank
