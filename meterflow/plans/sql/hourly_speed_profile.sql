WITH clean AS (
  SELECT *
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
),
r AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month_id, CAST(hour(pickup_ts) AS BIGINT) AS hour_of_day, trip_distance,
             date_diff('second', pickup_ts, dropoff_ts) AS d FROM clean)
SELECT month_id, hour_of_day, count(*) AS trips, sum(trip_distance) / sum(d) * 3600 AS mph
FROM r WHERE d BETWEEN 60 AND 14400 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY 1, 2 ORDER BY 1, 2
