-- uses: parsed_epoch_stamps
SELECT quarter(loaded_at) AS quarter, count(*) AS profiles FROM parsed_epoch_stamps GROUP BY 1
