-- uses: parsed_epoch_stamps
SELECT hour(loaded_at) AS hour, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
