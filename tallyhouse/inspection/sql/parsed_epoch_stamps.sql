SELECT id, dt_current_timestamp,
       CASE WHEN dt_current_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(dt_current_timestamp * 1000000)
       END AS loaded_at
FROM raw_user
