WITH stays AS (
    SELECT room_num, booking_id, CAST(epoch(date_trunc('second', check_in)) AS BIGINT) AS starts,
           CAST(epoch(date_trunc('second', check_out)) AS BIGINT) AS ends
    FROM bookings WHERE ends > starts
),
marked AS (
    SELECT *, (starts <= max(ends) OVER (PARTITION BY room_num ORDER BY starts, booking_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens
    FROM stays
),
spells AS (
    SELECT room_num, count(*) AS stays, max(ends) - min(starts) AS used,
           min(starts) - lag(max(ends)) OVER (PARTITION BY room_num ORDER BY spell) AS idle
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY room_num ORDER BY starts, booking_id) AS spell FROM marked)
    GROUP BY room_num, spell
)
SELECT room_num, CAST(coalesce(sum(stays), 0) AS BIGINT) AS stays, count(used) AS spells,
       CAST(coalesce(sum(used), 0) AS BIGINT) AS used_seconds, max(idle) AS longest_idle_seconds
FROM rooms LEFT JOIN spells USING (room_num)
GROUP BY room_num
