-- uses: load_operational_database
SELECT table_name, rows_after_second AS row_count FROM load_operational_database
