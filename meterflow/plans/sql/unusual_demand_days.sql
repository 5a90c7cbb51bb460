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
located AS (
  SELECT CAST(pickup_ts AS DATE) AS day, coalesce(borough, 'Unknown') AS borough
  FROM clean LEFT JOIN zones ON pu_location_id = zone_id
),
days AS (SELECT CAST(unnest(generate_series(DATE '2021-12-01', DATE '2022-02-28', INTERVAL 1 DAY)) AS DATE) AS day),
boroughs AS (SELECT DISTINCT borough FROM located),
counts AS (
  SELECT d.day, b.borough, count(l.day) AS trips
  FROM days d CROSS JOIN boroughs b LEFT JOIN located l ON l.day = d.day AND l.borough = b.borough
  GROUP BY d.day, b.borough
),
usual AS (SELECT *, median(trips) OVER (PARTITION BY borough, isodow(day)) AS usual_trips FROM counts),
spreads AS (SELECT *, median(abs(trips - usual_trips)) OVER (PARTITION BY borough, isodow(day)) AS spread FROM usual)
SELECT day, borough, trips, usual_trips, spread, trips / usual_trips - 1 AS change
FROM spreads WHERE spread > 0 AND abs(trips - usual_trips) > 5 * spread
