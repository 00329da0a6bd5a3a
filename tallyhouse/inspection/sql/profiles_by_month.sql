-- uses: parsed_epoch_stamps
SELECT month(loaded_at) AS month, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
