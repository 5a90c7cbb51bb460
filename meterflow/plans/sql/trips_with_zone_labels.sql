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
labels AS (SELECT zone_id, concat_ws(',', coalesce(z.borough, ''), coalesce(z.zone, ''), coalesce(z.service_zone, '')) AS label FROM zones z)
SELECT c.*, pu.label AS pu_label, dz.label AS do_label
FROM clean c LEFT JOIN labels pu ON c.pu_location_id = pu.zone_id LEFT JOIN labels dz ON c.do_location_id = dz.zone_id
