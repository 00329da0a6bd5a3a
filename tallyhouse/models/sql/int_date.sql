-- uses: stg_user
SELECT md5(coalesce(strftime(t, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_'))
           AS date_id,
       hour(t) AS hour, day(t) AS day_of_month, isodow(t) AS day_of_week, week(t) AS week,
       month(t) AS month, quarter(t) AS quarter, year(t) AS year, t AS dt_timestamp
FROM (SELECT DISTINCT dt_timestamp AS t FROM stg_user)
