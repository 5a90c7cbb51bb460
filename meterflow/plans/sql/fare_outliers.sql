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
r AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month_id, pickup_ts, pu_location_id, fare_amount FROM clean),
g AS (SELECT month_id, pu_location_id, avg(fare_amount) AS group_mean, stddev_pop(fare_amount) AS group_stddev FROM r GROUP BY 1, 2)
SELECT r.month_id, r.pickup_ts, r.pu_location_id, r.fare_amount, g.group_mean, g.group_stddev
FROM r JOIN g ON r.month_id = g.month_id AND r.pu_location_id = g.pu_location_id
WHERE g.group_stddev > 0 AND abs(r.fare_amount - g.group_mean) > 3 * g.group_stddev
