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
gaps AS (
  SELECT pu_location_id AS p, do_location_id AS d, pickup_ts,
    CASE WHEN pickup_ts - lag(pickup_ts) OVER w <= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS opens
  FROM clean WINDOW w AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts)
),
chains AS (
  SELECT p, d, sum(opens) OVER (PARTITION BY p, d ORDER BY pickup_ts ROWS UNBOUNDED PRECEDING) AS chain FROM gaps
),
sizes AS (SELECT p, d, chain, count(*) AS n FROM chains GROUP BY ALL)
SELECT p AS pu_location_id, d AS do_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_rides
FROM sizes GROUP BY p, d
