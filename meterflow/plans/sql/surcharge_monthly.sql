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
SELECT strftime(dropoff_ts, '%Y-%m') AS month_id,
       sum(congestion_surcharge) AS congestion_sum, count(*) FILTER (WHERE congestion_surcharge > 0) AS congestion_trips,
       sum(airport_fee) AS airport_sum, count(*) FILTER (WHERE airport_fee > 0) AS airport_trips,
       sum(tolls_amount) AS tolls_sum, count(*) FILTER (WHERE tolls_amount > 0) AS tolls_trips,
       sum(extra) AS extra_sum, count(*) FILTER (WHERE extra > 0) AS extra_trips
FROM clean GROUP BY 1 ORDER BY 1
