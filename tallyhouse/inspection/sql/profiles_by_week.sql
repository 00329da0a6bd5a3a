-- uses: parsed_epoch_stamps
SELECT week(loaded_at) AS week, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
