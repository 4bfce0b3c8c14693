WITH stored_counts AS (
    SELECT table_name AS target_table, column_name, count(*) AS stored_rows, count(*) - count(cell) AS stored_nulls
    FROM stored_cells GROUP BY ALL
),
import_counts AS (
    SELECT target_table, column_name, count(*) AS lines, count(*) FILTER (NOT given) AS omitted,
           count(*) FILTER (given AND raw IS NULL) AS nulled
    FROM import_cells GROUP BY ALL
)
SELECT target_table AS table_name, column_name, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(stored_nulls, 0) AS stored_nulls, coalesce(lines, 0) AS import_rows,
       coalesce(omitted, 0) AS import_omitted, coalesce(nulled, 0) AS import_nulls,
       coalesce(stored_nulls, 0) + CASE WHEN need = 'auto key' THEN 0 WHEN column_name = 'check_in' THEN import_nulls
                                        ELSE import_omitted + import_nulls END AS violations
FROM column_rules
LEFT JOIN stored_counts USING (target_table, column_name)
LEFT JOIN import_counts USING (target_table, column_name)
WHERE need IS NOT NULL
