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
p AS (SELECT strftime(pickup_ts, '%Y-%m-%d-%H') AS hour, payment_type, count(*) AS n FROM clean GROUP BY 1, 2),
m AS (SELECT *, max(n) OVER (PARTITION BY hour) AS mx FROM p)
SELECT hour, min(payment_type) AS payment_type, max(mx) AS payment_trips, count(*) > 1 AS tied
FROM m WHERE n = mx GROUP BY hour ORDER BY hour
