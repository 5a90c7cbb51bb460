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
d AS (SELECT CAST(dropoff_ts AS DATE) AS day, date_diff('second', pickup_ts, dropoff_ts) AS s FROM clean),
r AS (SELECT day, s, row_number() OVER (PARTITION BY day ORDER BY s) AS pos, count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, max(n) AS trips, max(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN s END) AS median_s,
       max(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN s END) AS p90_s
FROM r GROUP BY day ORDER BY day
