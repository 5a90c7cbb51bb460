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
events AS (
  SELECT pu_location_id AS zone_id, pickup_ts AS t, 1 AS out_, 0 AS in_ FROM clean WHERE dropoff_ts > pickup_ts
  UNION ALL SELECT do_location_id, dropoff_ts, 0, 1 FROM clean WHERE dropoff_ts > pickup_ts
),
short AS (
  SELECT CAST(t AS DATE) AS day, zone_id, out_, in_,
    sum(out_ - in_) OVER (PARTITION BY CAST(t AS DATE), zone_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS missing
  FROM events
)
SELECT day, zone_id, CAST(sum(out_) AS BIGINT) AS pickups, CAST(sum(in_) AS BIGINT) AS dropoffs,
  CAST(greatest(0, max(missing)) AS BIGINT) AS taxis_needed
FROM short GROUP BY day, zone_id
