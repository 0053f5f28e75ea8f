-- Bill lines dated the first of a month of the period match every calendar day of that month.
SELECT DISTINCT bill_id, bill_month, day(last_day(bill_month)) AS date_matches
FROM fact_billing
WHERE day(bill_month) = 1 AND bill_month BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
