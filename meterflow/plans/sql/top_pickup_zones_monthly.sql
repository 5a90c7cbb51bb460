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
c AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month_id, pu_location_id, count(*) AS trips FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_id ORDER BY trips DESC, pu_location_id) AS rank,
             trips / sum(trips) OVER (PARTITION BY month_id) AS share FROM c)
SELECT r.month_id, r.rank, r.pu_location_id, CASE WHEN z.zone_id IS NULL THEN NULL ELSE concat_ws(',', coalesce(z.borough, ''), coalesce(z.zone, ''), coalesce(z.service_zone, '')) END AS label, r.trips, r.share
FROM r LEFT JOIN zones z ON r.pu_location_id = z.zone_id WHERE r.rank <= 10 ORDER BY 1, 2
