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
stats AS (
  SELECT CAST(dropoff_ts AS DATE) AS day, do_location_id, count(*) AS trips, avg(passenger_count) AS avg_pax,
         avg(fare_amount) AS avg_fare, stddev_pop(fare_amount) AS stddev_fare
  FROM clean GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY trips DESC, do_location_id ASC) AS rank FROM stats
),
top AS (
  SELECT r.day, r.rank, r.do_location_id, CASE WHEN z.zone_id IS NULL THEN NULL ELSE concat_ws(',', coalesce(z.borough, ''), coalesce(z.zone, ''), coalesce(z.service_zone, '')) END AS label,
         r.trips, r.avg_pax, r.avg_fare, r.stddev_fare
  FROM ranked r LEFT JOIN zones z ON r.do_location_id = z.zone_id
  WHERE r.rank <= 5
)
SELECT strftime(day, '%Y-%m-%d') AS day,
       max(CASE WHEN rank = 1 THEN label END) AS DO1,
       max(CASE WHEN rank = 2 THEN label END) AS DO2,
       max(CASE WHEN rank = 3 THEN label END) AS DO3,
       max(CASE WHEN rank = 4 THEN label END) AS DO4,
       max(CASE WHEN rank = 5 THEN label END) AS DO5,
       max(CASE WHEN rank = 1 THEN avg_pax END) AS avg_pax_DO1,
       max(CASE WHEN rank = 2 THEN avg_pax END) AS avg_pax_DO2,
       max(CASE WHEN rank = 3 THEN avg_pax END) AS avg_pax_DO3,
       max(CASE WHEN rank = 4 THEN avg_pax END) AS avg_pax_DO4,
       max(CASE WHEN rank = 5 THEN avg_pax END) AS avg_pax_DO5,
       max(CASE WHEN rank = 1 THEN avg_fare END) AS avg_fare_DO1,
       max(CASE WHEN rank = 2 THEN avg_fare END) AS avg_fare_DO2,
       max(CASE WHEN rank = 3 THEN avg_fare END) AS avg_fare_DO3,
       max(CASE WHEN rank = 4 THEN avg_fare END) AS avg_fare_DO4,
       max(CASE WHEN rank = 5 THEN avg_fare END) AS avg_fare_DO5,
       max(CASE WHEN rank = 1 THEN stddev_fare END) AS stddev_fare_DO1,
       max(CASE WHEN rank = 2 THEN stddev_fare END) AS stddev_fare_DO2,
       max(CASE WHEN rank = 3 THEN stddev_fare END) AS stddev_fare_DO3,
       max(CASE WHEN rank = 4 THEN stddev_fare END) AS stddev_fare_DO4,
       max(CASE WHEN rank = 5 THEN stddev_fare END) AS stddev_fare_DO5
FROM top GROUP BY 1 ORDER BY 1
