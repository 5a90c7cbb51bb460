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
c AS (SELECT pu_location_id, strftime(dropoff_ts, '%Y-%m') AS month_id, count(*) AS trips FROM clean GROUP BY 1, 2),
j AS (SELECT c.pu_location_id, c.month_id, c.trips,
             CASE WHEN c.month_id > '2021-12' THEN coalesce(p.trips, 0) END AS prev_trips
      FROM c LEFT JOIN c p ON p.pu_location_id = c.pu_location_id
        AND strftime(CAST(p.month_id || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = c.month_id)
SELECT pu_location_id, month_id, trips, CAST(prev_trips AS BIGINT) AS prev_trips,
       CASE WHEN prev_trips = 0 OR prev_trips IS NULL THEN NULL ELSE (trips - prev_trips) / prev_trips END AS growth
FROM j ORDER BY 1, 2
