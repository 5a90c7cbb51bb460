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
air AS (SELECT zone_id FROM zones WHERE service_zone = 'Airport'),
f AS (SELECT CAST(dropoff_ts AS DATE) AS day, total_amount, airport_fee,
             pu_location_id IN (SELECT zone_id FROM air) AS from_air, do_location_id IN (SELECT zone_id FROM air) AS to_air FROM clean)
SELECT day, count(*) FILTER (WHERE from_air) AS from_airport, count(*) FILTER (WHERE to_air) AS to_airport,
       count(*) FILTER (WHERE from_air AND to_air) AS both_ways,
       avg(CASE WHEN from_air OR to_air THEN total_amount END) AS avg_total,
       sum(CASE WHEN from_air OR to_air THEN airport_fee END) AS fee_sum
FROM f GROUP BY 1 ORDER BY 1
