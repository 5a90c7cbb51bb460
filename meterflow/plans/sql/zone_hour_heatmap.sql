WITH clean AS (
  SELECT pickup_ts, dropoff_ts, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, passenger_count
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
)
SELECT pu_location_id,
       count(*) FILTER (WHERE hour(pickup_ts) = 0) AS h00,
       count(*) FILTER (WHERE hour(pickup_ts) = 1) AS h01,
       count(*) FILTER (WHERE hour(pickup_ts) = 2) AS h02,
       count(*) FILTER (WHERE hour(pickup_ts) = 3) AS h03,
       count(*) FILTER (WHERE hour(pickup_ts) = 4) AS h04,
       count(*) FILTER (WHERE hour(pickup_ts) = 5) AS h05,
       count(*) FILTER (WHERE hour(pickup_ts) = 6) AS h06,
       count(*) FILTER (WHERE hour(pickup_ts) = 7) AS h07,
       count(*) FILTER (WHERE hour(pickup_ts) = 8) AS h08,
       count(*) FILTER (WHERE hour(pickup_ts) = 9) AS h09,
       count(*) FILTER (WHERE hour(pickup_ts) = 10) AS h10,
       count(*) FILTER (WHERE hour(pickup_ts) = 11) AS h11,
       count(*) FILTER (WHERE hour(pickup_ts) = 12) AS h12,
       count(*) FILTER (WHERE hour(pickup_ts) = 13) AS h13,
       count(*) FILTER (WHERE hour(pickup_ts) = 14) AS h14,
       count(*) FILTER (WHERE hour(pickup_ts) = 15) AS h15,
       count(*) FILTER (WHERE hour(pickup_ts) = 16) AS h16,
       count(*) FILTER (WHERE hour(pickup_ts) = 17) AS h17,
       count(*) FILTER (WHERE hour(pickup_ts) = 18) AS h18,
       count(*) FILTER (WHERE hour(pickup_ts) = 19) AS h19,
       count(*) FILTER (WHERE hour(pickup_ts) = 20) AS h20,
       count(*) FILTER (WHERE hour(pickup_ts) = 21) AS h21,
       count(*) FILTER (WHERE hour(pickup_ts) = 22) AS h22,
       count(*) FILTER (WHERE hour(pickup_ts) = 23) AS h23,
       count(*) AS total
FROM clean GROUP BY 1 ORDER BY 1
