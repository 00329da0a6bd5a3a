-- uses: parsed_epoch_stamps
SELECT year(loaded_at) AS year, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
