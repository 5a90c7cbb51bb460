WITH clean AS (
  SELECT *
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
)
SELECT vendor_id, strftime(dropoff_ts, '%Y-%m') AS month_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance, count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') / count(*) AS stored_share
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
