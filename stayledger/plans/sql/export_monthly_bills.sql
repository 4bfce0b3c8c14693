SELECT booking_id, CAST(date_trunc('month', check_out) AS DATE) AS bill_month, first_name, last_name, address,
       total_charges
FROM earning_stays
