SELECT DISTINCT file_name, file_date FROM landing_lines LEFT JOIN {{file_dates}} USING (file_name)
