-- uses: parsed_epoch_stamps
SELECT isodow(loaded_at) AS day_of_week, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
