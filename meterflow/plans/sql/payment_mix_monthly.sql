WITH clean AS (
  SELECT pickup_ts, dropoff_ts, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, passenger_count
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
),
c AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month_id, payment_type, count(*) AS trips, avg(total_amount) AS avg_total FROM clean GROUP BY 1, 2)
SELECT c.month_id, c.payment_type, p.label, c.trips, c.trips / sum(c.trips) OVER (PARTITION BY c.month_id) AS share, c.avg_total
FROM c LEFT JOIN payment_types p ON c.payment_type = p.payment_type ORDER BY 1, 2
