WITH judged AS (
    SELECT line_no,
           CASE WHEN count(fault) > 0 THEN 'BAD_TYPE'
                WHEN bool_or(need IN ('key', 'required') AND raw IS NULL AND (given OR column_name <> 'check_in'))
                    THEN 'NULL_VALUE'
                WHEN bool_or(CASE WHEN column_name = 'phone' THEN length(CAST(CAST(number AS BIGINT) AS VARCHAR)) <> 10
                                  WHEN column_name = 'room_num' AND need = 'key'
                                      THEN length(CAST(CAST(number AS BIGINT) AS VARCHAR)) <> 4
                                  WHEN column_name = 'daily_cost' THEN number <= 0 END) THEN 'CHECK_FAILED'
                ELSE 'OK' END AS verdict
    FROM import_cells GROUP BY line_no
)
SELECT CASE WHEN target_table IN (SELECT target_table FROM column_rules) THEN target_table
            ELSE 'unknown' END AS table_name,
       coalesce(verdict, 'MALFORMED') AS status, count(*) AS line_count
FROM import_lines LEFT JOIN judged USING (line_no)
GROUP BY 1, 2
