WITH r AS (SELECT file_month, CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL OR payment_type IS NULL OR fare_amount IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL OR total_amount IS NULL OR passenger_count IS NULL THEN 'incomplete' WHEN pickup_ts < TIMESTAMP '2021-12-01 00:00:00' OR pickup_ts >= TIMESTAMP '2022-03-01 00:00:00' OR dropoff_ts < TIMESTAMP '2021-12-01 00:00:00' OR dropoff_ts >= TIMESTAMP '2022-03-01 00:00:00' THEN 'out_of_period' END AS reason FROM trip_records)
SELECT file_month, count(*) AS rows_read, count(*) FILTER (WHERE reason = 'incomplete') AS rows_incomplete,
       count(*) FILTER (WHERE reason = 'out_of_period') AS rows_out_of_period, count(*) FILTER (WHERE reason IS NULL) AS rows_kept
FROM r GROUP BY 1 ORDER BY 1
