SELECT table_name, key_value, count(*) - count(line_no) AS stored_rows, count(line_no) AS import_rows,
       min(line_no) AS first_line_no
FROM (
    SELECT * FROM stored_keys
    UNION ALL BY NAME
    SELECT target_table AS table_name, line_no,
           coalesce(CAST(CAST(number AS BIGINT) AS VARCHAR), lower(strip_accents(raw))) AS key_value
    FROM import_cells WHERE need IN ('key', 'auto key') AND raw IS NOT NULL AND fault IS NULL
)
GROUP BY table_name, key_value
HAVING count(*) > 1
