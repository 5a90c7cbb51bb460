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
roles AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month_id, 'pickup' AS role, pu_location_id AS zone_id FROM clean
          UNION ALL SELECT strftime(dropoff_ts, '%Y-%m'), 'dropoff', do_location_id FROM clean)
SELECT month_id, role, zone_id, count(*) AS trips FROM roles
WHERE zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
