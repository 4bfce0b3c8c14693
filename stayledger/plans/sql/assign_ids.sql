WITH ids AS (SELECT * FROM import_cells WHERE need = 'auto key'),
in_use AS (
    SELECT target_table, CAST(number AS BIGINT) AS id FROM ids WHERE fault IS NULL
    UNION ALL
    SELECT table_name, try_cast(key_value AS BIGINT) FROM stored_keys
)
SELECT line_no, target_table, last_id + row_number() OVER (PARTITION BY target_table ORDER BY line_no) AS new_id
FROM ids JOIN (SELECT target_table, greatest(max(id), 0) AS last_id FROM in_use GROUP BY ALL) USING (target_table)
WHERE raw IS NULL
