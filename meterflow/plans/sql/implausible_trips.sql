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
r AS (SELECT pickup_ts, dropoff_ts, trip_distance, date_diff('second', pickup_ts, dropoff_ts) AS duration_s FROM clean),
f AS (SELECT *, CASE WHEN duration_s < 0 THEN 'negative_duration' WHEN duration_s = 0 THEN 'zero_duration'
                     WHEN duration_s > 86400 THEN 'over_day'
                     WHEN trip_distance / duration_s * 3600 > 100 THEN 'too_fast' END AS rule FROM r)
SELECT * FROM f WHERE rule IS NOT NULL
