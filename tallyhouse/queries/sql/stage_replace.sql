WITH loading AS (SELECT file_name FROM {{landed_files}} WHERE decision = 'LOAD')
SELECT * FROM stg_raw_lines ANTI JOIN loading ON file_name = source_file
UNION ALL
SELECT * FROM {{data_lines}} SEMI JOIN loading USING (file_name)
