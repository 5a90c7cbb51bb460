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
m AS (SELECT * FROM (VALUES ('2021-12'), ('2022-01'), ('2022-02')) t(month_id)),
seen AS (SELECT DISTINCT strftime(dropoff_ts, '%Y-%m') AS month_id, pu_location_id FROM clean)
SELECT m.month_id, z.zone_id FROM m, zones z
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.month_id = m.month_id AND s.pu_location_id = z.zone_id)
ORDER BY 1, 2
