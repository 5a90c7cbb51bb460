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
rides AS (
  SELECT pu_location_id AS pu, do_location_id AS do_, p.borough AS pb, d.borough AS db, fare_amount AS fare,
    CAST(epoch(dropoff_ts) - epoch(pickup_ts) AS BIGINT) AS s
  FROM clean LEFT JOIN zones p ON pu_location_id = p.zone_id LEFT JOIN zones d ON do_location_id = d.zone_id
  WHERE fare_amount > 0 AND dropoff_ts > pickup_ts
),
by_zone AS (SELECT pu, do_, count(*) AS n, quantile_disc(fare, 0.5) AS fare, quantile_disc(s, 0.5) AS s FROM rides GROUP BY 1, 2 HAVING count(*) >= 10),
by_borough AS (SELECT pb, db, count(*) AS n, quantile_disc(fare, 0.5) AS fare, quantile_disc(s, 0.5) AS s FROM rides GROUP BY 1, 2 HAVING count(*) >= 10),
city AS (SELECT count(*) AS n, quantile_disc(fare, 0.5) AS fare, quantile_disc(s, 0.5) AS s FROM rides),
labels AS (SELECT *, coalesce(borough, '') || ',' || coalesce(zone, '') || ',' || coalesce(service_zone, '') AS label FROM zones)
SELECT a.zone_id AS pu_location_id, b.zone_id AS do_location_id, a.label AS pickup, b.label AS dropoff,
  CASE WHEN z.n IS NOT NULL THEN 'zones' WHEN o.n IS NOT NULL THEN 'boroughs' ELSE 'city' END AS basis,
  coalesce(z.n, o.n, city.n) AS trips, coalesce(z.fare, o.fare, city.fare) AS fare, coalesce(z.s, o.s, city.s) AS duration_s
FROM labels a CROSS JOIN labels b CROSS JOIN city
LEFT JOIN by_zone z ON z.pu = a.zone_id AND z.do_ = b.zone_id
LEFT JOIN by_borough o ON o.pb = a.borough AND o.db = b.borough
