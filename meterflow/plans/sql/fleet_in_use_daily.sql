WITH clean AS (
  SELECT DISTINCT pickup_ts, dropoff_ts, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, passenger_count
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
),
ridden AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM clean WHERE dropoff_ts > pickup_ts),
days AS (SELECT unnest(generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2022-02-28', INTERVAL 1 DAY)) AS d),
parts AS (SELECT d, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b FROM days JOIN ridden ON a < d + INTERVAL 1 DAY AND b > d),
moments AS (SELECT DISTINCT d, a AS t FROM parts),
levels AS (
  SELECT m.d, m.t, count(*) AS n FROM moments m JOIN parts p ON p.d = m.d AND p.a <= m.t AND p.b > m.t GROUP BY m.d, m.t
),
best AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1),
hours AS (SELECT d, sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS h FROM parts GROUP BY d)
SELECT CAST(best.d AS DATE) AS day, n AS peak_trips, t AS peak_at, h AS occupied_hours FROM best JOIN hours ON best.d = hours.d
