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
rows AS (SELECT strftime(pickup_ts, '%Y-%m-%d %H') AS hour, pu_location_id, payment_type, tip_amount FROM clean),
h AS (SELECT hour, count(*) AS trips, avg(tip_amount) AS avg_tip, stddev_pop(tip_amount) AS stddev_tip FROM rows GROUP BY hour),
z AS (SELECT hour, pu_location_id, count(*) AS n FROM rows GROUP BY hour, pu_location_id),
lists AS (SELECT z.hour, list(CAST(z.pu_location_id AS VARCHAR) || ':' || printf('%.6f', round(z.n / h.trips, 6)) ORDER BY z.pu_location_id) AS percs_array
          FROM z JOIN h ON z.hour = h.hour GROUP BY z.hour),
p AS (SELECT hour, payment_type, count(*) AS n FROM rows GROUP BY hour, payment_type),
tops AS (SELECT hour, payment_type FROM (SELECT hour, payment_type, n, max(n) OVER (PARTITION BY hour) AS mx FROM p) WHERE n = mx)
SELECT h.hour AS timestamp, h.avg_tip, h.stddev_tip, t.payment_type AS most_popular_payment,
       '[' || array_to_string(l.percs_array, ', ') || ']' AS trips_distribution, l.percs_array
FROM h JOIN tops t ON h.hour = t.hour JOIN lists l ON h.hour = l.hour
ORDER BY 1, 4
