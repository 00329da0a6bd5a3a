-- uses: parsed_epoch_stamps
SELECT day(loaded_at) AS day_of_month, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
